"""End-to-end model tests: validation data isolation, saving, loading, experiments and their outputs."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from tagloom.features.embedding import SentenceModelEncoder
from tagloom.features.featurizer import FUSED, Preparer
from tagloom.jobs.inputs import Inputs
from tagloom.learning.linear import LinearSVM
from tagloom.learning.store import IncompleteModelError, load_model, save_model
from tagloom.learning.workbench import Recipe, TrainingSession
from tagloom.operators.cleaning import TextCleaner
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def read_csv_rows(directory):
    parts = [
        list(csv.reader(path.open(newline="")))
        for path in sorted(Path(directory).glob("part-*"))
    ]
    assert all(
        part[0] == ["Unique ID", *[f"Label {n}" for n in range(1, 11)]]
        for part in parts
    )
    return [row for part in parts for row in part[1:]]


def test_load_model_requires_sentence_encoder_used_in_training(spark, inputs, tmp_path):
    def count_letters(batch, batch_size):
        return [[text.count(letter) for letter in "aeprw"] for text in batch]

    encoder = SentenceModelEncoder(
        lambda: SimpleNamespace(encode=count_letters), width=5
    )
    with TrainingSession.of(
        inputs.docs, Preparer(TextCleaner.english(spark), encoder), [FUSED]
    ) as session:
        model = session.run(Recipe(FUSED, LinearSVM(c=0.1))).model
    save_model(spark, model, str(tmp_path))
    with pytest.raises(ValueError, match="pass it as `encoder`"):
        load_model(spark, str(tmp_path))
    reloaded = load_model(spark, str(tmp_path), encoder)
    assert rows_of(reloaded.tag(inputs.unlabelled)) == rows_of(
        model.tag(inputs.unlabelled)
    )


def test_load_model_rejects_incomplete_directory(spark, inputs, tmp_path):
    def assert_load_fails(error_pattern):
        with pytest.raises(IncompleteModelError, match=error_pattern):
            load_model(spark, str(tmp_path))

    assert_load_fails("no finished model")
    save_model(spark, inputs.saved_model(), str(tmp_path))
    manifest = json.loads((tmp_path / "manifest.json").read_text())
    (tmp_path / ".manifest.json.crc").unlink()
    (tmp_path / "manifest.json").write_text(
        json.dumps(manifest | {"tables": {"lost": manifest["tables"]["lexicon"]}})
    )
    assert_load_fails("lost is missing")
    (tmp_path / "manifest.json").write_text(json.dumps(manifest))
    next((tmp_path / "word_vectors").glob("part-*")).unlink()
    assert_load_fails("rows that were saved")
    (tmp_path / "manifest.json").write_text(json.dumps(manifest)[:40])
    assert_load_fails("damaged")

"""Small test corpora and pure-Python reference implementations. All texts and identifiers are synthetic."""

import random
import re
import string
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "score size digest node root head words matches spans document copy route hash key a.b".split()
EDGE_CASE_DOCUMENTS = [
    (9001, None, "en", "web"),
    (9002, "", None, None),
    (9003, " \t\r\n", "en", "web"),
    (9004, "12 34 !!", "de", None),
    (9005, "Same Row twice", "en", "web"),
    (9005, "Same Row twice", "en", "web"),
    (9006, "ÄÖÜ İ \N{KELVIN SIGN} 漢字 😀 no\N{NO-BREAK SPACE}break \x00", None, "Ünï"),
    (9007, "again and " * 150_000, "en", "long"),
    (None, "a text without an id", "en", "web"),
]

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables with extra conflicting columns and return the directory path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(schema))
        for extra_col in CONFLICTING_COLUMNS:
            table = table.append_column(
                extra_col, pa.array(["extra"] * len(rows), pa.string())
            )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(SCHEMAS[name]))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def random_words(
    rng: random.Random, n_words: int, vocab_size: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_CASE)
    )


def fold(doc_id: int | None) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5


def min_component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest id in each row's connected component. `edges` are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]

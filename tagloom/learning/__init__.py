"""One-vs-rest classification: learners, end-to-end text models, validation strategies and experiments."""

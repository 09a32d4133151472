"""The jobs: each is a function of DataFrames, plus a runner taking (spark, source folder)."""

"""Fixtures for the corpus tests."""

import os

import pytest


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use fewer shuffle partitions to speed up jobs with many small stages."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder with the tokenizer files", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]

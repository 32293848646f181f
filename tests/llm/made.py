"""Small corpora for tests.  All texts are made up, credentials and personal data included."""

from __future__ import annotations

import os
import random

SCHEMA = "doc_id long, text string, lang string, source string"


def documents(spark, texts, first_id=1):
    """Documents with ids in order, all of one language and source."""
    return spark.createDataFrame([(i, t, "en", "web") for i, t in enumerate(texts, first_id)], SCHEMA)


def table(spark, size, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], size, f"{name}.parquet"))


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def noise(parts, count, longest, seed=0):
    """Random strings put together from the given parts."""
    source = random.Random(seed)
    return ["".join(source.choices(parts, k=source.randint(0, longest))) for _ in range(count)]

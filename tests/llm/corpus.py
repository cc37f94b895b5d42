"""Helpers for testing with small corpora. All text is synthetic."""

import random

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ka lo mi ne su ta ri vo pe dü ñe çi ba zu fo ge".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def read_stored_rows(corpus_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df) -> bool:
    return any(node in get_executed_plan(df) for node in ("Python", "Pandas", "Arrow"))

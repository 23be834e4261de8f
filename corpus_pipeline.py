"""From raw documents to packed training sequences, in five stages.

Poor documents go first, then exact copies, then near copies; the rest is mixed by source and packed.
Each stage's rows are written to the folder that the session's executors share and read again by the
next one, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwise.llm.exact_index import drop_exact_copies
from loadwise.llm.mixing import apply_mix
from loadwise.llm.packing import pack_corpus
from loadwise.llm.quality import drop_poor_documents
from loadwise.llm.set_join import drop_similar
from loadwise.llm.shared import stage, table

STAGES = [
    ("quality", drop_poor_documents),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_similar),
    ("mix", apply_mix),
    ("pack", pack_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences."""
    docs = table(spark, folder, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)

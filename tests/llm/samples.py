"""Sample documents and test helpers. All texts are synthetic, including the corrupted ones."""

import random
import re

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  words ",
    "\nÉcole ÉCOLE e\u0301cole ΟΔΟΣ İ ß 漢字 🙂🙂\n",
    "no\u00a0break\u2003em\u0085next\x1cfile \u0301mark",
    "nul\x00byte \x00 it's 'll 12345",
    "<|endoftext|> a<|startoftext|>b <s> </s> <0x41> <|ENDOFTEXT|>",
    "same line\nsame line\r\nsame line\n \n \nsame line",
    "a a a a a a",
    "x" * 30_000,
]


def prose(seed, n_words=120):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu la me ni po ru sa te vi wo the ing".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        " ".join(words[start : start + 12]).capitalize() + ".\n"
        for start in range(0, n_words, 12)
    )


def documents(spark, texts):
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(2)


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' internal or output columns."""
    names = """key row id group fingerprint component_id score kept failure_bits n_words _measures content ids piece
        length start sequence_id n_tokens host path rule verdict keys digest licence lines label vector cell source
        part outcome serial""".split()
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in names if name not in df.columns)
    )


def stored(source, table, *columns):
    """Read the given columns of a sample Parquet table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{source}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def count_shuffles_with_column(df, column):
    """Count the shuffles in the physical plan of ``df`` whose input includes ``column``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan))

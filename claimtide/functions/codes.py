"""Diagnosis codes, identifiers and surrogate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    md5,
    regexp_count,
    trim,
    upper,
    when,
)

from claimtide.functions import ColumnOrName, as_column

# The shortest ICD-10 code is a three-character category such as E11.
MIN_DIAGNOSIS_LENGTH = 3


def normalize_diagnosis_code(code: ColumnOrName) -> Column:
    """Trim and uppercase an ICD-10 code, returning null if it is too short to be valid.

    Only letters and digits count toward the length, but punctuation is preserved: ``e11.9`` becomes
    ``E11.9`` and ``E-1`` becomes null.
    """
    normalized = upper(trim(code))
    return when(
        regexp_count(normalized, lit("[A-Z0-9]")) >= MIN_DIAGNOSIS_LENGTH, normalized
    )


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Build a non-null MD5 key that matches exactly when all columns match under null-safe equality.

    Values are length-prefixed so they cannot collide with a separator or the null marker.
    """
    string_cols = [as_column(column).cast("string") for column in columns]
    return md5(
        concat(
            *(
                coalesce(concat(length(col), lit(":"), col), lit("-"))
                for col in string_cols
            )
        )
    )


def cast_ids_to_string(df: DataFrame) -> DataFrame:
    """Cast every ``*_id`` column to string.

    IDs stay numeric during processing to keep shuffles small and break ties in numeric order. They are
    published as strings because spreadsheets and dashboards misformat 13-digit numbers.
    """
    return df.withColumns(
        {
            name: F.col(name).cast("string")
            for name in df.columns
            if name.endswith("_id")
        }
    )

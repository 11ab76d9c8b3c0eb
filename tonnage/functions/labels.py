"""Published labels of material columns, as Spark expressions over a column-name column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col

# Abbreviations in material labels and their expansions, applied in this order.
LABEL_EXPANSIONS = (
    (" CM", " Compostable Material"),
    ("SW Stream", "Other Solid Waste Stream Materials"),
    ("ICD", "Industrial, Construction, and Demolition Materials"),
    ("BFS", "Biosolids, Food Processing Residuals, and Sewage Sludge"),
)
# A label that is exactly this word is expanded as a whole.
PAPER = ("Paper", "Paper and Paperboard")


def material_label(name: str | Column) -> Column:
    """Label of a material column.

    The text after 'Total_' and before the last '_recei' or '_recycled' (case-sensitive;
    the whole name when there is no such text), without a trailing '_Materials' and any
    '__c', with '_' as spaces, then the abbreviations expanded.
    """
    name = col(name)
    core = F.regexp_extract(name, r"Total_(.*)_(recei|recycled)", 1)
    text = F.coalesce(F.nullif(core, F.lit("")), name)
    text = F.regexp_replace(text, "__c", "")
    text = F.regexp_replace(text, "_Materials$", "")
    text = F.regexp_replace(text, "_", " ")
    for short, full in LABEL_EXPANSIONS:
        text = F.replace(text, F.lit(short), F.lit(full))
    return F.when(text == PAPER[0], F.lit(PAPER[1])).otherwise(text)

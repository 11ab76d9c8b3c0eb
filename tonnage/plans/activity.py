"""Approximate count of active facilities per county and year, for large archives.

Each share column gets its own mergeable HyperLogLog sketch (Apache DataSketches,
``hll_sketch_agg``) inside one wide aggregate per year: sketches combine on the map side,
so the shuffle carries a few kilobytes per year and partition instead of every distinct
(county, year, facility) triple. With ``lg_config_k`` 14 the sketch stays in its exact
coupon mode for small counts (well past 100 facilities) and its relative error beyond that
is about 0.8%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import fields as FD
from ..functions import parse_year
from ..functions.sqltext import ident, text
from ..operators.stack import stack_rows

LG_CONFIG_K = 14


def approx_active_facilities(latest: DataFrame, schema: StructType, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """(name, data_year, facilities): estimated distinct facility ids with a positive share.

    Year texts that read as the same year are pooled. Pairs without any facility are
    left out.
    """
    shares = FD.share_columns(schema)
    dated = latest.where(F.col(FD.YEAR).isNotNull() & F.col("facility_id").isNotNull()).withColumn(
        "data_year", parse_year(FD.YEAR)
    )
    sketches = dated.groupBy("data_year").agg(
        *[
            F.expr(f"hll_sketch_agg(CASE WHEN {ident(s)} > 0 THEN facility_id END, {int(lg_config_k)}) AS _s{i}")
            for i, s in enumerate(shares)
        ]
    )
    rows = [
        {"name": text(FD.share_label(s)), "facilities": f"hll_sketch_estimate(_s{i})"} for i, s in enumerate(shares)
    ]
    return stack_rows(sketches, ["data_year"], rows).where(F.col("facilities") > 0).select(
        "name", "data_year", "facilities"
    )

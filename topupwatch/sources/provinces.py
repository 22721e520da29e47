"""Province names from configuration, for deployments that have no province table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, explode, lit

from topupwatch.operators.joins import broadcast_if_small
from topupwatch.sources.tables import SCHEMAS

# Maps mainland China's telecom province codes to province names.
PROVINCE_NAMES = {
    "100": "北京",
    "200": "广东",
    "210": "上海",
    "220": "天津",
    "230": "重庆",
    "240": "辽宁",
    "250": "江苏",
    "270": "湖北",
    "280": "四川",
    "290": "陕西",
    "311": "河北",
    "351": "山西",
    "371": "河南",
    "431": "吉林",
    "451": "黑龙江",
    "471": "内蒙古",
    "531": "山东",
    "551": "安徽",
    "571": "浙江",
    "591": "福建",
    "731": "湖南",
    "771": "广西",
    "791": "江西",
    "851": "贵州",
    "871": "云南",
    "891": "西藏",
    "898": "海南",
    "931": "甘肃",
    "951": "宁夏",
    "971": "青海",
    "991": "新疆",
}


def configured_provinces(
    spark: SparkSession, names: Mapping[str, str] = PROVINCE_NAMES
) -> DataFrame:
    """Build a ``province_code``, ``province_name`` lookup table from a code-to-name mapping."""
    province_map = create_map(*(lit(text) for pair in names.items() for text in pair))
    exploded = explode(province_map.cast("map<string, string>"))
    return spark.range(1, numPartitions=1).select(
        exploded.alias("province_code", "province_name")
    )


def provinces_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the province lookup from a ``code,name`` CSV, as strings to preserve leading zeros."""
    provinces_df = spark.read.csv(
        path, SCHEMAS["province_codes"], mode="FAILFAST", escape='"'
    )
    if (
        duplicate := provinces_df.groupBy("province_code")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise ValueError(
            f"{path} names province {duplicate.province_code!r} more than once"
        )
    return broadcast_if_small(provinces_df)

"""Connected groups of campus ids and federal aid ids.

Every cleaned row links its campus id and federal aid id. Campuses that share
an id, directly or through any chain of rows, form one component. Each campus
is linked to the smallest campus of each of its ids, which keeps the link
table as small as the pairs themselves even where one id covers a campus chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslake.operators.components import connected_components


def links(sc_clean: DataFrame, ip_clean: DataFrame) -> DataFrame:
    """Distinct (unitid, opeid) pairs seen together, both present and the id not negative."""
    cols = ["unitid", "opeid"]
    both = sc_clean.select(*cols).unionByName(ip_clean.select(*cols))
    return both.where(F.col("unitid").isNotNull() & F.col("opeid").isNotNull() & (F.col("opeid") >= 0)).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label every campus with the smallest campus id of its component."""
    hubs = edges.groupBy("opeid").agg(F.min("unitid").alias("dst"))
    return connected_components(edges.join(hubs, "opeid").select(F.col("unitid").alias("src"), "dst")).select(
        F.col("node").alias("unitid"), F.col("component").alias("label"))


def opeid_lineage_components(sc_clean: DataFrame, ip_clean: DataFrame) -> DataFrame:
    """One row per linked campus: its component's smallest campus id, sorted ids and campus count."""
    edges = links(sc_clean, ip_clean).checkpoint()
    labels = components(edges)
    per_comp = edges.join(labels, "unitid").groupBy("label").agg(
        F.array_sort(F.collect_set("opeid")).alias("opeids"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("unitids"))
    return labels.join(per_comp, "label").join(sizes, "label").select(
        "unitid", F.col("label").alias("component_id"), "opeids", F.col("unitids").cast("bigint"))

"""Services that guests order together, as candidates for packages."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.sources.tables import Tables

#: A package is worth listing from one in so many stays with services.
ONE_IN = 1000


def service_packages(t: Tables, one_in: int = ONE_IN) -> DataFrame:
    """Every set of two or more services that at least one in ``one_in`` stays ordered.

    ``lift`` tells how much more often the set is ordered than if guests chose
    each service on its own.  Frequent sets are grown from prefix trees, so that
    no stay is expanded into all of its subsets.  Services that are no longer in
    the catalogue don't count.
    """
    baskets = (t.booking_services.join(t.services.select("service_id"), "service_id", "left_semi")
               .groupBy("booking_id").agg(F.collect_set("service_id").alias("items")))
    total = F.lit(baskets.count())
    # The support is a fraction: a little less keeps sets on the border, and whole numbers decide.
    sets = FPGrowth(minSupport=0.999 / one_in).fit(baskets).freqItemsets.filter(F.col("freq") * one_in >= total)
    sets = sets.select(F.array_sort("items").alias("items"), F.col("freq").alias("stays"))
    shares = sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("stays") / total).alias("share"))
    members = sets.filter(F.size("items") > 1).withColumn("item", F.explode("items")).join(shares, "item")
    return members.groupBy(F.array_join("items", ",").alias("services"), "stays").agg(F.product("share").alias("expected")).select(
        "services", "stays", (F.col("stays") / total / F.col("expected")).alias("lift"))

"""Keep the stored tables consistent: set orphans apart and merge records of one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions import expr as E
from innkeep.operators.changes import ChangeSet, materialize
from innkeep.operators.identity import customer_identity_clusters
from innkeep.sources.tables import Tables


def quarantine_orphans(t: Tables) -> ChangeSet:
    """Split stays, charges and invoices into rows whose references hold and rows that point at missing records.

    References are followed from table to table: what hangs on a quarantined
    stay is quarantined, too.  ``tables`` are the consistent rest, ``reports``
    the quarantined rows with all their columns and the reason.
    """
    def known(table: DataFrame, key: str) -> DataFrame:
        return table.select(key, F.lit(True).alias(f"has_{key}")).distinct()

    def missing(key: str, reason: str) -> tuple[Column, str]:
        return F.col(f"has_{key}").isNull(), reason

    stays = materialize(t.bookings_once.join(known(t.customers, "customer_id"), "customer_id", "left").join(known(t.rooms, "room_id"), "room_id", "left")
                        .withColumn("reason", E.first_error(missing("customer_id", "CUSTOMER_MISSING"), missing("room_id", "ROOM_MISSING"))))
    sound = known(stays.filter("reason is null"), "booking_id")
    lines = materialize(t.booking_services.join(sound, "booking_id", "left").join(known(t.services, "service_id"), "service_id", "left")
                        .withColumn("reason", E.first_error(missing("booking_id", "BOOKING_MISSING"), missing("service_id", "SERVICE_MISSING"))))
    bills = materialize(t.invoices.join(sound, "booking_id", "left").withColumn("reason", E.first_error(missing("booking_id", "BOOKING_MISSING"))))
    tables, reports, found = {}, {}, None
    for name, key, rows in (("bookings", "booking_id", stays), ("booking_services", "id", lines), ("invoices", "invoice_id", bills)):
        columns = getattr(t, name).columns
        tables[name] = rows.filter("reason is null").select(*columns)
        reports[f"{name}_quarantined"] = rows.filter("reason is not null").select(*columns, "reason")
        own = rows.filter("reason is not null").select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), "reason")
        found = own if found is None else found.unionByName(own)
    return ChangeSet(found, tables, reports=reports)


QUARANTINE_ORPHANS_SQL = """
WITH b AS (SELECT booking_id, CASE WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'CUSTOMER_MISSING'
                                   WHEN room_id NOT IN (SELECT room_id FROM rooms) THEN 'ROOM_MISSING' END AS reason
           FROM (SELECT DISTINCT * FROM bookings)),
     ok AS (SELECT booking_id FROM b WHERE reason IS NULL)
SELECT 'bookings' AS table_name, booking_id AS row_id, reason FROM b WHERE reason IS NOT NULL
UNION ALL
SELECT 'booking_services', id, CASE WHEN booking_id NOT IN (SELECT * FROM ok) THEN 'BOOKING_MISSING' ELSE 'SERVICE_MISSING' END
FROM booking_services WHERE booking_id NOT IN (SELECT * FROM ok) OR service_id NOT IN (SELECT service_id FROM services)
UNION ALL
SELECT 'invoices', invoice_id, 'BOOKING_MISSING' FROM invoices WHERE booking_id NOT IN (SELECT * FROM ok)
"""


def merge_duplicate_customers(t: Tables) -> ChangeSet:
    """Merge customer records of one person into the oldest one and hand it their bookings.

    Records are one person's if they share e-mail or phone, directly or through
    others.  If two of them have different citizen ids, nobody is merged; such
    customers are reported for review.  The survivor keeps its own values and
    takes missing ones from the oldest other record that has them.
    """
    clusters = customer_identity_clusters(t).filter("cluster_size > 1").select("customer_id", "cluster_id")
    people = materialize(t.customers.join(clusters, "customer_id"))
    id_key = F.regexp_replace("cccd", r"[\s\p{Z}\x{FEFF}]+", "")

    def first(name: str) -> Column:
        has = F.coalesce(E.ws_trim(name) != "", F.lit(False))
        return F.min(F.when(has, F.struct("customer_id", name)))[name].alias(f"first_{name}")

    contacts = ("email", "phone", "cccd")
    facts = materialize(people.groupBy("cluster_id").agg((F.count_distinct(F.when(id_key != "", id_key)) > 1).alias("conflict"), *map(first, contacts)))
    judged = people.join(facts, "cluster_id").withColumn("outcome", F.when(F.col("conflict"), "conflict").when(
        F.col("customer_id") == F.col("cluster_id"), "kept").otherwise("merged"))
    judged = materialize(judged)
    merged = judged.filter("outcome = 'merged'").select("customer_id", F.col("cluster_id").alias("survivor_id"))
    moved = materialize(t.bookings.join(merged, "customer_id").dropDuplicates(["booking_id"]))
    counts = moved.groupBy("customer_id").agg(F.count(F.lit(1)).alias("bookings_moved"))
    outcomes = judged.join(counts, "customer_id", "left").select(
        "customer_id", "outcome", F.when(~F.col("conflict"), F.col("cluster_id")).alias("survivor_id"), F.coalesce("bookings_moved", F.lit(0)).cast("long").alias("bookings_moved"))
    columns = t.customers.columns
    survivors = judged.filter("outcome = 'kept'").select(*[
        F.when(F.coalesce(E.ws_trim(c), F.lit("")) == "", F.coalesce(f"first_{c}", c)).otherwise(F.col(c)).alias(c) if c in contacts else F.col(c) for c in columns])
    return ChangeSet(outcomes, changed={"customers": survivors, "bookings": moved.withColumn("customer_id", F.col("survivor_id")).select(*t.bookings.columns)},
                     removed={"customers": merged}, reports={"customers_in_conflict": judged.filter("conflict").select(*columns, "cluster_id")})

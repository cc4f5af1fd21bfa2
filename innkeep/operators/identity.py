"""Identity: login resolution, signup duplicates and customer record clusters.

OR conditions (email or phone) are split into separate equi-joins and
recombined, so no join falls back to a nested loop.  Record clusters are the
connected components of the customer / contact-key graph, found by
min-label propagation over the two-column edge list; each round is a join
and a grouped minimum, and its result is checkpointed to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.functions import expr as E
from innkeep.functions.graph import connected_components
from innkeep.operators.changes import materialize
from innkeep.sources.tables import Tables


def resolve_accounts(t: Tables) -> DataFrame:
    """Resolve login identifiers: staff by username first, else customer by email or phone."""
    req = (t.desk_requests.filter(F.col("kind") == "login")
           .select("seq", E.ws_trim("login").alias("key")))
    emp = t.employees.select(F.lower("username").alias("ukey"), "employee_id", "full_name",
                             "role", "status")
    e_hit = (req.join(emp, F.lower(req["key"]) == emp["ukey"])
             .groupBy("seq").agg(F.min_by(F.struct("employee_id", "full_name", "role", "status"),
                                          F.col("employee_id")).alias("e")))
    cus = t.customers.select("customer_id", "full_name", "role", "email", "phone")
    by_email = req.join(cus, F.lower(req["key"]) == E.email_key(cus["email"]))
    by_phone = req.join(cus, req["key"] == cus["phone"])
    c_cols = ["seq", "customer_id", "full_name", "role"]
    c_hit = (by_email.select(*c_cols).unionByName(by_phone.select(*c_cols))
             .groupBy("seq").agg(F.min_by(F.struct("customer_id", "full_name", "role"),
                                          F.col("customer_id")).alias("c")))
    j = req.join(e_hit, "seq", "left").join(c_hit, "seq", "left")
    is_e = F.col("e").isNotNull()
    is_c = ~is_e & F.col("c").isNotNull()
    return j.select(
        "seq",
        F.when(is_e, F.lit("employee")).when(is_c, F.lit("customer")).alias("account_type"),
        F.when(is_e, F.col("e.employee_id")).when(is_c, F.col("c.customer_id"))
        .alias("account_id"),
        F.when(is_e, F.col("e.full_name")).when(is_c, F.col("c.full_name")).alias("full_name"),
        F.when(is_e, F.col("e.role")).when(is_c, F.col("c.role")).alias("role"),
        F.when(is_e, F.col("e.status") == "locked").when(is_c, F.lit(False)).alias("locked"))


RESOLVE_ACCOUNTS_SQL = r"""
WITH r AS (SELECT seq, regexp_replace(login, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')
                  AS k FROM desk_requests WHERE kind = 'login'),
     e AS (SELECT r.seq, arg_min(e.employee_id, e.employee_id) AS id,
                  arg_min(e.full_name, e.employee_id) AS full_name,
                  arg_min(e.role, e.employee_id) AS role, arg_min(e.status, e.employee_id) AS st
           FROM r JOIN employees e ON lower(e.username) = lower(r.k) GROUP BY r.seq),
     c AS (SELECT r.seq, arg_min(c.customer_id, c.customer_id) AS id,
                  arg_min(c.full_name, c.customer_id) AS full_name,
                  arg_min(c.role, c.customer_id) AS role
           FROM r JOIN customers c
             ON lower(regexp_replace(c.email, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'))
                = lower(r.k) OR c.phone = r.k
           GROUP BY r.seq)
SELECT r.seq,
       CASE WHEN e.id IS NOT NULL THEN 'employee' WHEN c.id IS NOT NULL THEN 'customer' END
         AS account_type,
       coalesce(e.id, c.id) AS account_id,
       CASE WHEN e.id IS NOT NULL THEN e.full_name ELSE c.full_name END AS full_name,
       CASE WHEN e.id IS NOT NULL THEN e.role ELSE c.role END AS role,
       CASE WHEN e.id IS NOT NULL THEN e.st = 'locked' WHEN c.id IS NOT NULL THEN false END
         AS locked
FROM r LEFT JOIN e ON e.seq = r.seq LEFT JOIN c ON c.seq = r.seq
"""


def existing_customers(t: Tables, signups: DataFrame | None = None) -> DataFrame:
    """For each signup, whether a stored customer already uses its email or phone."""
    s = (signups if signups is not None else t.signups).select("seq", "email", "phone")
    emails = (t.customers.select(E.email_key("email").alias("ekey"))
              .filter(F.col("ekey").isNotNull()).distinct().withColumn("email_hit", F.lit(True)))
    phones = (t.customers.select(F.col("phone").alias("pkey"))
              .filter(F.col("pkey").isNotNull()).distinct().withColumn("phone_hit", F.lit(True)))
    j = (s.withColumn("ekey", E.email_key("email")).withColumn("pkey", F.col("phone"))
         .join(emails, "ekey", "left").join(phones, "pkey", "left"))
    et = F.coalesce("email_hit", F.lit(False))
    pt = F.coalesce("phone_hit", F.lit(False))
    return j.select("seq", et.alias("email_taken"), pt.alias("phone_taken"),
                    (et | pt).alias("exists"))


EXISTING_CUSTOMERS_SQL = r"""
WITH ce AS (SELECT DISTINCT lower(regexp_replace(email,
              '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS k FROM customers
            WHERE email IS NOT NULL),
     cp AS (SELECT DISTINCT phone AS k FROM customers WHERE phone IS NOT NULL),
     s AS (SELECT seq, lower(regexp_replace(email,
              '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS ek, phone FROM signups)
SELECT s.seq, ce.k IS NOT NULL AS email_taken, cp.k IS NOT NULL AS phone_taken,
       (ce.k IS NOT NULL OR cp.k IS NOT NULL) AS "exists"
FROM s LEFT JOIN ce ON ce.k = s.ek LEFT JOIN cp ON cp.k = s.phone
"""


def contact_edges(customers: DataFrame) -> DataFrame:
    """customer_id -> contact key edges: e-mail and compacted phone, empty keys dropped."""
    email = E.email_key("email")
    phone = F.regexp_replace(F.col("phone"), "[\\s\\p{Z}\\x{FEFF}-]", "")
    edges = customers.select("customer_id", F.array(
        F.when(email != "", F.concat(F.lit("e:"), email)),
        F.when(phone != "", F.concat(F.lit("p:"), phone))).alias("ks"))
    return (edges.select("customer_id", F.explode("ks").alias("key"))
            .filter(F.col("key").isNotNull()).distinct())


def customer_identity_clusters(t: Tables) -> DataFrame:
    """Customer records linked directly or through chains of shared e-mail or phone."""
    cust = t.customers.select("customer_id", "email", "phone")
    edges = materialize(contact_edges(cust))
    # All customers of a contact hang on its first one.
    first = edges.groupBy("key").agg(F.min("customer_id").alias("first_id"))
    roots = connected_components(edges.join(first, "key").select("customer_id", "first_id"))
    labels = (cust.select("customer_id").join(roots.withColumnRenamed("node", "customer_id"), "customer_id", "left")
              .select("customer_id", F.coalesce("root", "customer_id").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select("customer_id", F.col("label").alias("cluster_id"), "cluster_size"))

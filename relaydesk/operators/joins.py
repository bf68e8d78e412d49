"""Joins of the delivery reports and the guard on broadcasting.

The gateway and tenant tables are dimensions of bounded size, so the joined
dimension is broadcast to the fact scan — but only after its row count has
been checked against a limit.  Past the limit the join is left to the planner
(sort-merge, with AQE free to re-plan at run time).  The request join pairs two
tables that both grow with the data and is never hinted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaydesk.functions.documents import GATEWAY_SCHEMA, REQUEST_SCHEMA, TENANT_SCHEMA, parse_document
from relaydesk.functions.keys import uuid_is_valid, uuid_key, uuid_or_null
from relaydesk.operators.filters import tenant_predicate

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, built_from: Sequence[DataFrame] = ()) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    ``built_from`` may list the tables ``df`` is made of by projections,
    filters and joins only: its rows are then at most the product of theirs,
    and counting those plain scans is cheaper than running ``df``.  When the
    product is over the bound, ``df`` itself is counted.  A dimension that has
    grown past the bound is joined by shuffle instead.
    """
    if built_from:
        product = 1
        for source in built_from:
            product *= max(1, source.limit(max_rows + 1).count())
            if product > max_rows:
                break
        if product <= max_rows:
            return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def tenant_dimension(tenants: DataFrame) -> DataFrame:
    """Tenant key and host name."""
    doc = parse_document("entity", TENANT_SCHEMA)
    return tenants.select(uuid_or_null(F.col("id")).alias("tenant_key"), doc["fqdn"].alias("fqdn"))


def gateway_dimension(gateways: DataFrame) -> DataFrame:
    """Gateway key, driver name and the owning tenant key as stored and normalised."""
    parsed = gateways.select(F.col("id"), parse_document("entity", GATEWAY_SCHEMA).alias("doc"))
    app_raw = F.col("doc.appId")
    return parsed.select(
        F.col("id").alias("gateway_id"),
        uuid_or_null(F.col("id")).alias("gateway_key"),
        F.col("doc.name").alias("sms_driver_name"),
        app_raw.alias("app_id_raw"),
        uuid_or_null(app_raw).alias("app_key"),
        (app_raw.isNotNull() & ~F.coalesce(uuid_is_valid(app_raw), F.lit(False))).alias("app_key_malformed"),
    )


def join_tenant(gateways: DataFrame, tenants: DataFrame) -> DataFrame:
    """Gateway to owning tenant on the UUID in the gateway's ``appId``.

    A left join, so gateways whose key is malformed stay visible to the caller,
    which raises only if a delivery actually uses one.  Gateways with a NULL or
    unknown tenant get a NULL ``fqdn``.
    """
    g = gateway_dimension(gateways)
    t = tenant_dimension(tenants)
    return g.join(t, g["app_key"] == t["tenant_key"], "left").select(
        "gateway_key", "gateway_id", "sms_driver_name", "app_key_malformed", "fqdn"
    )


def scoped_gateways(gateways: DataFrame, tenants: DataFrame, tenant: str, excluded: Sequence[str]) -> DataFrame:
    """Gateways of the tenants in scope, plus those with a malformed tenant key."""
    dim = join_tenant(gateways, tenants)
    return dim.where(tenant_predicate(F.col("fqdn"), tenant, excluded) | F.col("app_key_malformed"))


def join_gateway(
    reports: DataFrame, gateway_dim: DataFrame, key: str = "sms_configuration_id", dim_sources: Sequence[DataFrame] = ()
) -> DataFrame:
    """Transfer report to gateway on the UUID named inside the report element.

    Malformed keys in the reports fail the job; NULL and unmatched keys drop
    the row.  The dimension is broadcast behind a size check, made on
    ``dim_sources`` (the tables it is joined from) when given.
    """
    keyed = reports.withColumn("gateway_key", uuid_key(F.col(key), "smsConfigurationId"))
    joined = keyed.join(bounded_broadcast(gateway_dim, built_from=dim_sources), "gateway_key", "inner")
    # A filter, not a dropped column: the optimizer would prune an unused check.
    # It names a column of each side so that it stays above the join and fires
    # only for gateways that deliveries actually use.
    checked = F.when(
        F.col("app_key_malformed") & F.col(key).isNotNull(),
        F.raise_error(F.lit("malformed UUID in gateway appId")),
    ).otherwise(F.lit(True))
    return joined.where(checked).drop("app_key_malformed")


def request_texts(requests: DataFrame) -> DataFrame:
    """Request id and the message text found at ``task.text``."""
    doc = parse_document("entity", REQUEST_SCHEMA)
    return requests.select(F.col("id").alias("request_id"), doc["task"]["text"].alias("messagetext"))


def join_request(deliveries: DataFrame, requests: DataFrame, fk: str = "service_task_request_fk") -> DataFrame:
    """Delivery to request on the stored request id; NULL or unknown ids drop the row.

    Both sides grow with the data, so this is a shuffle join; AQE may still
    switch strategy or split skewed partitions at run time.
    """
    texts = request_texts(requests)
    return deliveries.join(texts, deliveries[fk] == texts["request_id"], "inner").drop("request_id")

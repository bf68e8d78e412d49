"""What became of messages, and what they cost: routes by country, message parts, undelivered requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relaydesk.functions.documents import RESULT_SCHEMA, SMS_RESULT_TYPE, parse_document
from relaydesk.operators.filters import failure_predicate
from relaydesk.operators.joins import bounded_broadcast, request_texts


def destination_country_failures(deliveries: DataFrame, calling_codes: DataFrame) -> DataFrame:
    """Failure rate per country calling code and gateway, beside the rates of the whole country and gateway.

    A delivery belongs to the longest code (``calling_code``, ``country``) that
    its destination's digits 0-9 begin with; without one, or without a
    destination, its code is NULL, which is a group of its own.  Stored copies
    count each time.  If a route fails through every gateway the fault is the
    country's; if a gateway fails for every country it is the gateway's.

    Deliveries are first counted per gateway and leading digits, no more of
    them than the longest code has.  Only these counts meet the codes, once per
    length that codes have, as an equality join.
    """
    codes = calling_codes.where(F.col("calling_code") != "").select("calling_code", "country")
    lengths = sorted(r[0] for r in codes.select(F.length("calling_code")).distinct().collect())
    digits = F.regexp_replace("destination", "[^0-9]", "")
    leading = F.coalesce(F.substring(digits, 1, max(lengths, default=0)), F.lit(""))
    counted = deliveries.groupBy(leading.alias("leading"), "gateway_id", "sms_driver_name").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count(F.when(failure_predicate(F.col("successful")), F.lit(1))).alias("failures")
    )
    prefixes = counted.select("leading").distinct().select(
        "leading", F.explode(F.array(*[F.substring("leading", 1, n) for n in lengths]).cast("array<string>")).alias("calling_code")
    )
    matched = prefixes.join(bounded_broadcast(codes), "calling_code").groupBy("leading").agg(
        F.max(F.struct(F.length("calling_code"), "calling_code", "country")).alias("code")
    )
    per_route = (
        counted.join(matched, "leading", "left")
        .groupBy(F.col("code.calling_code"), F.col("code.country"), "gateway_id", "sms_driver_name")
        .agg(F.sum("deliveries").alias("deliveries"), F.sum("failures").alias("failures"))
    )

    def rate(of: str | None = None) -> Column:
        if of is None:
            return F.col("failures") / F.col("deliveries")
        whole = Window.partitionBy(of)
        return F.sum("failures").over(whole) / F.sum("deliveries").over(whole)

    return per_route.select(
        "calling_code",
        "country",
        "gateway_id",
        "sms_driver_name",
        "deliveries",
        "failures",
        rate().alias("failure_rate"),
        rate("calling_code").alias("country_failure_rate"),
        rate("gateway_id").alias("gateway_failure_rate"),
    )


# The GSM 7-bit default alphabet and its extension table (3GPP TS 23.038).
GSM_DEFAULT = (
    "@£$¥èéùìòÇ\nØø\rÅåΔ_ΦΓΛΩΠΨΣΘΞÆæßÉ !\"#¤%&'()*+,-./0123456789:;<=>?"
    "¡ABCDEFGHIJKLMNOPQRSTUVWXYZÄÖÑÜ§¿abcdefghijklmnopqrstuvwxyzäöñüà"
)
GSM_EXTENSION = "\f^{}\\[~]|€"


def in_gsm_alphabet(text: Column) -> Column:
    return F.translate(text, GSM_DEFAULT + GSM_EXTENSION, "") == ""


def message_parts(text: Column) -> Column:
    """SMS parts that a text is sent in; NULL stays NULL.

    In the GSM alphabet a character of the extension table takes two places,
    and a part holds 160 places alone or 153 as one of several.  Any other text
    is measured in UTF-16 code units, 70 alone or 67.  Empty text is one part.
    """
    extended = F.length(text) - F.length(F.translate(text, GSM_EXTENSION, ""))
    utf16 = F.octet_length(F.encode(text, "UTF-16BE")) / 2

    def parts(length: Column, alone: int, several: int) -> Column:
        return F.when(length <= alone, F.lit(1)).otherwise(F.ceil(length / several))

    return F.when(in_gsm_alphabet(text), parts(F.length(text) + extended, 160, 153)).otherwise(
        F.when(text.isNotNull(), parts(utf16, 70, 67))
    )


def tenant_message_parts(deliveries: DataFrame, requests: DataFrame) -> DataFrame:
    """Monthly statement per tenant of the SMS parts sent, failed deliveries included.

    A result stored repeatedly counts once, each of its transfer reports
    counts.  ``month`` is the first day of the unrounded time's month.
    ``without_text`` are deliveries without a known request or with a NULL
    text; they add no parts.

    Deliveries are counted per request before they meet the texts, and only
    the parts of a text travel, not the text.  So neither deliveries without a
    request nor a request with many deliveries come together in one task.
    """
    month = F.trunc("inserted_raw", "month").alias("month")
    once = deliveries.select("id", "position", "fqdn", month, "service_task_request_fk").dropDuplicates(["id", "position"])
    sent = once.groupBy("fqdn", "month", "service_task_request_fk").agg(F.count(F.lit(1)).alias("sent"))
    text = F.col("messagetext")
    sizes = request_texts(requests).select("request_id", message_parts(text).alias("size"), (~in_gsm_alphabet(text)).alias("unicode"))
    sized = sent.join(sizes, F.col("service_task_request_fk") == F.col("request_id"), "left")

    def total(col: Column) -> Column:
        return F.coalesce(F.sum(col), F.lit(0)).cast("long")

    return sized.groupBy("fqdn", "month").agg(
        total(F.col("sent")).alias("deliveries"),
        total(F.col("sent") * F.col("size")).alias("parts"),
        total(F.when(F.col("unicode"), F.col("sent"))).alias("unicode_deliveries"),
        total(F.when(F.col("size").isNull(), F.col("sent"))).alias("without_text"),
    )


def undelivered_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Requests that no SMS result delivered, with how far each one got.

    A result answers the request whose id it names, by exact text.  It is an
    attempt if it has a transfer report.  ``state`` is 'no_result', 'no_report'
    (results, but no attempt), 'failed' (an attempt has a status) or 'unknown'.
    ``attempts`` counts distinct attempts and ``last_inserted`` is the newest
    result's time.  Stored copies change nothing.

    The results are reduced to one row per request before the join, so every
    request is read and joined once.
    """
    doc = F.explode(F.array(parse_document("entity", RESULT_SCHEMA))).alias("doc")
    sms = results.where(F.col("service_task_request_fk").isNotNull()).select("id", "inserted", "service_task_request_fk", doc)
    sms = sms.where(F.col("doc.entityType") == SMS_RESULT_TYPE)
    attempt = F.size("doc.result.transferReports") > 0
    per_result = sms.groupBy(F.col("service_task_request_fk").alias("answered_id"), "id").agg(
        F.max("inserted").alias("inserted"), F.max(attempt).alias("attempt"), F.max(F.when(attempt, F.col("doc.successful"))).alias("status")
    )
    answered = per_result.groupBy("answered_id").agg(
        F.count(F.when(F.col("attempt"), F.lit(1))).alias("attempts"),
        F.max(F.coalesce(F.col("status") == "true", F.lit(False))).alias("delivered"),
        F.count("status").alias("statuses"),
        F.max("inserted").alias("last_inserted"),
    )
    joined = requests.select(F.col("id").alias("request_id")).join(answered, F.col("request_id") == F.col("answered_id"), "left")
    state = (
        F.when(F.col("answered_id").isNull(), "no_result")
        .when(F.col("attempts") == 0, "no_report")
        .when(F.col("statuses") > 0, "failed")
        .otherwise("unknown")
    )
    return joined.where(~F.coalesce("delivered", F.lit(False))).select(
        "request_id", state.alias("state"), F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_inserted"
    )

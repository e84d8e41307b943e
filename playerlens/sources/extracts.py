"""Raw CSV export lines parsed into typed events, with invalid lines set aside.

Parsing is column expressions over the line text (regular expressions, split, try_cast),
so it runs inside whole-stage code generation and scales with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of an export, in file order; the header line names them with '#' before the
# first three.
EXTRACT_COLUMNS = ("account_id", "event_time", "event_name", "online_time", "level", "level_training",
                   "game_result", "iaa_daily_count", "iaa_result", "iaa_type", "diamond_consume_amount")
HEADER = "#account_id,#event_time,#event_name,online_time,level,level_training,game_result,iaa_daily_count," \
         "iaa_result,iaa_type,diamond_consume_amount"
INTEGER_COLUMNS = ("online_time", "level", "level_training", "iaa_daily_count", "diamond_consume_amount")

# Possessive repeats: a line is read once, however many quotes it holds.
_FIELD = r'(?:"[^"]*+"|[^,"]*+)'
_LINE = rf"^{_FIELD}(?:,{_FIELD}){{{len(EXTRACT_COLUMNS) - 1}}}\z"
_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}\z"
_INTEGER = r"^[+-]?\d+\z"


def _clean(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r\\z", "")


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, r'^"(.*)"\z', "$1")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank, non-header line with its typed fields and a rejection reason (null if valid)."""
    text = lines.select("extract_id", "line_no", "line", _clean(F.col("line")).alias("_text"))
    body = text.filter((F.col("_text") != "") & (F.col("_text") != HEADER))
    quotes = F.length(F.col("_text")) - F.length(F.regexp_replace("_text", '"', ""))
    # Every field of a well-formed line follows a comma once one is put before the first.
    parts = F.when(F.col("_text").rlike(_LINE), F.regexp_extract_all(
        F.concat(F.lit(","), "_text"), F.lit(f",({_FIELD})"), F.lit(1)))
    parsed = body.withColumn("_parts", parts)
    fields = {c: F.when(F.length(_unquote(F.get("_parts", i))) > 0, _unquote(F.get("_parts", i)))
              for i, c in enumerate(EXTRACT_COLUMNS)}
    typed = parsed.select("extract_id", "line_no", "line", "_text", "_parts",
                          *[fields[c].alias(f"_raw_{c}") for c in EXTRACT_COLUMNS])
    checks = [
        (quotes % 2 == 1, "unclosed quote"),
        (~F.col("_text").rlike(_LINE), "wrong field count or quoting"),
        (F.col("_raw_account_id").isNull(), "empty account_id"),
        (F.col("_raw_event_name").isNull(), "empty event_name"),
        (F.col("_raw_event_time").isNull() | ~F.col("_raw_event_time").rlike(_TIME)
         | F.expr("try_cast(_raw_event_time AS TIMESTAMP_NTZ)").isNull(), "bad event_time"),
    ]
    for c in INTEGER_COLUMNS:
        raw = F.col(f"_raw_{c}")
        checks.append((raw.isNotNull() & (~raw.rlike(_INTEGER) | F.expr(f"try_cast(_raw_{c} AS BIGINT)").isNull()),
                       f"bad {c}"))
    reason = F.lit(None).cast("string")
    for cond, why in reversed(checks):
        reason = F.when(cond, F.lit(why)).otherwise(reason)
    out = [F.col("extract_id").cast("bigint").alias("extract_id"), F.col("line_no").cast("int").alias("line_no")]
    for c in EXTRACT_COLUMNS:
        raw = F.col(f"_raw_{c}")
        if c in INTEGER_COLUMNS:
            out.append(F.expr(f"try_cast(_raw_{c} AS BIGINT)").alias(c))
        elif c == "event_time":
            out.append(F.expr("try_cast(_raw_event_time AS TIMESTAMP_NTZ)").alias(c))
        else:
            out.append(raw.alias(c))
    return typed.select(*out, F.col("line"), reason.alias("reason"))


def valid_events(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).drop("line", "reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("extract_id", "line_no", F.col("line").alias("text"),
                                                             "reason")


def identified_events(parsed: DataFrame) -> DataFrame:
    """Valid lines as events. Lines of one extract with the same text are resends and have one event_id.

    Ids are hashes below zero, so they never meet those the game server gives.
    """
    event_id = F.xxhash64("extract_id", _clean(F.col("line"))).bitwiseOR(F.lit(-(1 << 63)))
    return parsed.filter(F.col("reason").isNull()).select(event_id.alias("event_id"), *EXTRACT_COLUMNS).distinct()

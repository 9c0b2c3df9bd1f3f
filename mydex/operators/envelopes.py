"""Envelope parsing: validity, groups and records.

An envelope is one user's export ``{"data": [[record, ...], ...]}``.  The
payload is parsed once into ``groups``: an array with one entry per element of
``data``; list groups become arrays of record JSON text, anything else
(objects, numbers, null) becomes a null entry and is skipped downstream.
All work is row-local, so these operators never shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mydex.functions.columns import proposal_of, scheme_of, stem_of

# A JSON number outside strings, after any text without one; strings are skipped as a whole.
BARE_NUMBER = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
               r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[\s,\]}])')
# A string that begins with a bracket, as an element of a list.
LIST_LIKE_TEXT = r'[\[,]\s*"\['

# The payload is read as the first element of a list that a mark ends.  Text after the object moves the mark away.
END = '{"_end":true}'
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def proposal_of_file(file_name) -> Column:
    """The proposal of a delivery: its file name before the first '/'."""
    return proposal_of(F.col(file_name) if isinstance(file_name, str) else file_name)


def may_hold(payload: Column, schemes: list[str]) -> Column:
    """False only for payloads without a record of the ``schemes``, told from their text before they are read.

    A scheme's letters stand in the text as they are, unless JSON escapes are in use.
    """
    return reduce(Column.__or__, [payload.contains(text) for text in ("\\u", *schemes)])


def _read_payload(payload: Column, fields: str) -> Column:
    """The payload and the end mark as structs of ``fields``."""
    return F.from_json(F.concat(F.lit("["), payload, F.lit(f",{END}]")), f"array<struct<{fields}_end: boolean>>", STRICT)


def _is_whole(read: Column) -> Column:
    """Whether a payload was one JSON object and nothing else."""
    return F.coalesce((F.size(read) == 2) & F.get(read, 0).isNotNull() & F.get(read, 1)["_end"], F.lit(False))


def is_valid_payload(payload: Column) -> Column:
    """True when the payload is one JSON object and nothing else."""
    return F.get(F.transform(F.array(_read_payload(payload, "")), _is_whole), 0)


def quote_numbers(payload: Column) -> Column:
    """The payload with bare numbers as strings, so that parsing keeps their text (``1.50``, ``1e5``)."""
    return F.regexp_replace(payload, BARE_NUMBER, '$1"$2"')


def _mixed_groups(payload: Column) -> Column:
    """``payload_groups`` for any payload: each element of ``data`` is read as text first, then as a list if it is one.

    Reading turns a list and a string with the same letters into the same
    text, so payloads with a string like that are looked at again for the types.
    """
    elements = F.try_variant_get(F.try_parse_json(payload), "$.data", "array<variant>")
    strings = F.when(payload.contains('"[') & payload.rlike(LIST_LIKE_TEXT),
                     F.transform(elements, lambda e: F.schema_of_variant(e) == "STRING"))

    def groups(p: Column) -> Column:
        def group(text: Column, i: Column) -> Column:
            is_list = F.startswith(text, F.lit("[")) & ~F.coalesce(F.get(p["strings"], i), F.lit(False))
            return F.when(is_list, F.from_json(text, "array<string>"))
        data = F.coalesce(F.get(p["read"], 0)["data"], F.array().cast("array<string>"))
        return F.when(_is_whole(p["read"]), F.transform(data, group))

    read = F.struct(_read_payload(payload, "data: array<string>, ").alias("read"), strings.alias("strings"))
    return F.get(F.transform(F.array(read), groups), 0)


def payload_groups(payload: Column) -> Column:
    """``data`` as array<array<string>>: other elements than lists are null, and an invalid payload is.

    Most payloads hold lists only and are read in one go.  Any other element
    leaves ``data`` null there, and the payload is read again element by element.
    """
    def groups(read: Column) -> Column:
        data = F.get(read, 0)["data"]
        return F.when(_is_whole(read) & data.isNotNull(), data).otherwise(_mixed_groups(payload))

    return F.get(F.transform(F.array(_read_payload(payload, "data: array<array<string>>, ")), groups), 0)


def valid_envelopes(deliveries: DataFrame, number_text: bool = False) -> DataFrame:
    """Envelopes whose payload parses, with their groups; ``number_text`` keeps numbers as they are written.

    Exploding the one-element list drops invalid payloads without reading the others twice.
    Numbers are quoted once: a lambda's argument is a value, while an expression
    is worked out again wherever it occurs.
    """
    payload = F.array(quote_numbers(F.col("payload")) if number_text else F.col("payload"))
    return deliveries.select(
        *[c for c in deliveries.columns if c != "payload"], proposal_of("file_name").alias("proposal"),
        stem_of("file_name").alias("stem"),
        F.explode(F.filter(F.transform(payload, payload_groups), lambda g: g.isNotNull())).alias("groups"))


def parse_submissions(deliveries: DataFrame) -> DataFrame:
    """Validation summary of each distinct delivery.

    n_groups counts list groups, bad_groups the skipped non-list elements and
    n_records the records inside list groups; all three are null when the
    payload is not a JSON object.
    """
    groups = F.col("groups")
    return deliveries.withColumn("groups", payload_groups(F.col("payload"))).select(
        "sub_id", proposal_of("file_name").alias("proposal"), stem_of("file_name").alias("stem"), "user_ref",
        "create_at", groups.isNotNull().alias("valid"),
        F.size(F.filter(groups, lambda g: g.isNotNull())).cast("int").alias("n_groups"),
        F.aggregate(groups, F.lit(0), lambda acc, g: acc + F.coalesce(F.size(g), F.lit(0)))
        .cast("int").alias("n_records"),
        F.size(F.filter(groups, lambda g: g.isNull())).cast("int").alias("bad_groups"),
    )


def quarantined_payloads(deliveries: DataFrame) -> DataFrame:
    """Deliveries whose payload cannot be used, with the reason."""
    p = F.col("payload")
    reason = (F.when(F.get_json_object(p, "$").isNotNull(), F.lit("not_an_object"))
              .otherwise(F.lit("invalid_json")))
    return (deliveries.filter(~is_valid_payload(p))
            .select("sub_id", "file_name", "user_ref", "received_at", reason.alias("reason")))


def delivery_counts(submissions: DataFrame) -> DataFrame:
    """Delivered rows against distinct sub_ids."""
    return submissions.agg(F.count(F.lit(1)).alias("delivered"),
                           F.count_distinct("sub_id").alias("distinct_sub_ids"))


def records(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record of a list group, tagged with its scheme.

    ``keep`` lists envelope columns to carry (default: ids, user and profile).
    """
    carry = keep or [c for c in envelopes.columns if c not in ("groups",)]
    g = envelopes.select(*carry, F.posexplode("groups").alias("group_pos", "group"))
    r = (g.filter(F.col("group").isNotNull())
         .select(*carry, "group_pos", F.posexplode("group").alias("record_pos", "record")))
    return r.withColumn("scheme", scheme_of("record"))


def scheme_inventory(envelopes: DataFrame) -> DataFrame:
    """Records, submissions and users per (proposal, scheme)."""
    r = records(envelopes, keep=["sub_id", "proposal", "user_ref"])
    return (r.groupBy("proposal", "scheme")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("sub_id").alias("submissions"),
                 F.count_distinct("user_ref").alias("users")))

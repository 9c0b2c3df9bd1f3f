"""Whole-payload work on JSON of any depth: field profile and de-identification.

Spark's JSON functions need the fields to be known.  These jobs treat every
field at every depth, so payloads pass through Arrow batches to small Python
helpers; counting and everything else stays in Spark.
"""

from __future__ import annotations

import hashlib
import hmac
import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mydex.operators.envelopes import is_valid_payload

# Fields that identify a person, an account or a contract wherever they occur.
IDENTIFYING = {"accountNumber", "cardId", "cardNumber", "policyNumber", "carNumber", "residentID",
               "checkupTarget", "doctor", "licenseNumber"}
# Fields that identify a person in a profile record only.
IDENTIFYING_IN_PROFILE = {"email", "name", "phoneNumber"}


class Number(str):
    """A JSON number as it is written, so that no digit is lost."""


def parse(text: str):
    return json.loads(text, parse_int=Number, parse_float=Number)


def scheme_of(record) -> str | None:
    identifier = record.get("identifier")
    scheme = identifier.get("scheme") if isinstance(identifier, dict) else None
    return scheme if scheme is None or isinstance(scheme, str) else render(scheme)


def json_type(value) -> str:
    """The JSON type of a parsed value."""
    for kind, name in ((dict, "object"), (list, "array"), (Number, "number"), (str, "string"), (bool, "boolean")):
        if isinstance(value, kind):
            return name
    return "null"


def fields(record: dict) -> Iterator[tuple[str, str]]:
    """(path, JSON type) of every value below a record; ``[]`` stands for the elements of an array."""
    todo = [(key, value) for key, value in record.items()]
    while todo:
        path, value = todo.pop()
        yield path, json_type(value)
        if isinstance(value, dict):
            todo.extend((f"{path}.{key}", inner) for key, inner in value.items())
        elif isinstance(value, list):
            todo.extend((f"{path}[]", inner) for inner in value)


def _printable(text: str | None) -> str | None:
    """Text that Arrow accepts: half of a surrogate pair, which JSON can escape, becomes '?'."""
    return text if text is None else text.encode("utf-8", "replace").decode("utf-8")


def _field_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch, how often each field occurs and in how many payloads."""
    for batch in batches:
        occurrences, submissions = Counter(), Counter()
        for payload in batch["payload"]:
            here = Counter()
            data = parse(payload).get("data")
            for group in data if isinstance(data, list) else []:
                for record in group if isinstance(group, list) else []:
                    if isinstance(record, dict):
                        scheme = scheme_of(record)
                        here.update((scheme, *field) for field in fields(record))
            occurrences.update(here)
            submissions.update(here.keys())
        yield pd.DataFrame([(*map(_printable, key), n, submissions[key]) for key, n in occurrences.items()],
                           columns=["scheme", "path", "json_type", "occurrences", "submissions"])


def payload_field_profile(deliveries: DataFrame) -> DataFrame:
    """Occurrences of every field of every record per scheme, path and JSON type.

    ``deliveries`` has one row per submission, so the payloads that hold a
    field add up over batches to its distinct submissions.
    """
    counts = (deliveries.filter(is_valid_payload(F.col("payload"))).select("payload")
              .mapInPandas(_field_counts, "scheme string, path string, json_type string, "
                                          "occurrences bigint, submissions bigint"))
    return (counts.groupBy("scheme", "path", "json_type")
            .agg(F.sum("occurrences").alias("occurrences"), F.sum("submissions").alias("submissions")))


def render(value) -> str:
    """JSON text of a parsed value, numbers as they were written."""
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{render(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(render, value)) + "]"
    return str(value) if isinstance(value, Number) else json.dumps(value)


def token_of(text: str, key: bytes) -> str:
    """A token that links equal texts and can't be computed without the key."""
    return hmac.new(key, text.encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest()


def hidden(value, key: bytes):
    """A value with tokens for its texts, numbers and booleans; null and '' stay."""
    if isinstance(value, dict):
        return {k: hidden(v, key) for k, v in value.items()}
    if isinstance(value, list):
        return [hidden(v, key) for v in value]
    if value is None or value == "":
        return value
    return token_of(value if isinstance(value, str) else render(value), key)


def without_identifiers(value, key: bytes):
    """A parsed value in which tokens replace whatever identifies a person."""
    if isinstance(value, list):
        return [without_identifiers(v, key) for v in value]
    if not isinstance(value, dict):
        return value
    hide = IDENTIFYING | (IDENTIFYING_IN_PROFILE if scheme_of(value) == "UserInfo" else set())
    return {k: hidden(v, key) if k in hide else without_identifiers(v, key) for k, v in value.items()}


def deidentify(deliveries: DataFrame, key: bytes) -> DataFrame:
    """Valid deliveries with tokens in place of users and of identifying values in their payloads.

    Equal text gets the same token in every column, payload and run with the
    same ``key``.  Everything else in a payload keeps its value and order.
    """
    @F.pandas_udf("string")
    def user_token(users: pd.Series) -> pd.Series:
        return users.map(lambda text: hidden(text, key), na_action="ignore")

    @F.pandas_udf("string")
    def clean_payload(payloads: pd.Series) -> pd.Series:
        return payloads.map(lambda text: render(without_identifiers(parse(text), key)))

    return (deliveries.filter(is_valid_payload(F.col("payload")))
            .select("sub_id", "file_name", user_token("user_ref").alias("user_token"), "create_at",
                    clean_payload("payload").alias("payload")))

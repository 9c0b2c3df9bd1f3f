"""User profiles carried by envelopes.

The profile of an envelope is its first UserInfo record in the last list
group that holds any UserInfo record.  It is found with array functions on
the parsed groups, so no join or shuffle is needed to attach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mydex.functions.columns import decode_gender, parse_created, scheme_of

USER_INFO_SCHEMA = (
    "struct<gender: string, birthDate: string, regionOfResidence: string, email: string, "
    "installedAppList: array<struct<name: string>>, deviceModel: string, "
    "mobileNetworkOperator: string, name: string, phoneNumber: string>"
)

PROFILE_COLUMNS = [
    "user_gender", "user_birth", "user_region", "user_email", "user_installed_app",
    "user_device_model", "user_mobile_carrier", "user_name", "user_phone_number",
]


def profile_record(groups: Column) -> Column:
    """JSON text of the envelope's profile record, or null."""
    def is_info(r):
        return scheme_of(r) == "UserInfo"
    holding = F.filter(groups, lambda g: F.exists(F.coalesce(g, F.array().cast("array<string>")), is_info))
    last = F.try_element_at(holding, F.lit(-1))
    return F.get(F.filter(last, is_info), 0)


def profile_struct(groups: Column) -> Column:
    """The nine profile columns as one struct.

    The record is found and read once, as the only element of a list, and the columns are taken from the result.
    """
    def columns(info: Column) -> Column:
        apps = F.array_join(F.transform(info["installedAppList"], lambda a: a["name"]), "/")
        return F.struct(
            decode_gender(info["gender"]).alias("user_gender"),
            info["birthDate"].alias("user_birth"),
            info["regionOfResidence"].alias("user_region"),
            info["email"].alias("user_email"),
            apps.alias("user_installed_app"),
            info["deviceModel"].alias("user_device_model"),
            info["mobileNetworkOperator"].alias("user_mobile_carrier"),
            info["name"].alias("user_name"),
            info["phoneNumber"].alias("user_phone_number"),
        )

    return F.get(F.transform(F.array(F.from_json(profile_record(groups), USER_INFO_SCHEMA)), columns), 0)


def with_profile(envelopes: DataFrame) -> DataFrame:
    """Add the ``profile`` struct column to valid envelopes."""
    return envelopes.withColumn("profile", profile_struct(F.col("groups")))


def user_profiles(envelopes: DataFrame) -> DataFrame:
    """One row per valid envelope with its nine profile columns."""
    return with_profile(envelopes).select("sub_id", "profile.*")


def latest_user_profile(envelopes: DataFrame) -> DataFrame:
    """Each user's profile from their newest envelope that carries one.

    Newest is by parsed creation time, unparsed last, ties by greater sub_id.
    One aggregate with partial aggregation, so a very active user costs no
    more than one row per map task before the shuffle.
    """
    p = with_profile(envelopes).select("sub_id", "user_ref", "create_at", "profile")
    has_any = F.lit(False)
    for c in PROFILE_COLUMNS:
        has_any = has_any | F.col(f"profile.{c}").isNotNull()
    ts = parse_created(F.col("create_at"))
    order = F.struct(ts.isNotNull().alias("parsed"), ts.alias("ts"), F.col("sub_id"))
    picked = (p.filter(F.col("user_ref").isNotNull() & has_any)
              .groupBy("user_ref")
              .agg(F.max_by(F.struct("sub_id", "profile"), order).alias("best")))
    return picked.select("user_ref", "best.sub_id", "best.profile.*")


# What is left of a profile once email, name and phone number, which identify a person alone, are taken out.
SHARED_ATTRIBUTES = ["user_gender", "user_birth", "user_region", "user_installed_app", "user_device_model",
                     "user_mobile_carrier"]
SMALL_GROUP = 5


def reidentification_risk(profiles: DataFrame) -> DataFrame:
    """Per set of attributes: groups of users with equal values, users alone in theirs and users in small ones.

    Takes one profile per user.  Null equals null and differs from ''.  Users
    with the same whole profile are counted first, so the groups of all 63 sets
    are added up from distinct profiles.
    """
    names, n = SHARED_ATTRIBUTES, len(SHARED_ATTRIBUTES)
    subsets = [([c for i, c in enumerate(names) if not left_out >> (n - 1 - i) & 1], left_out)
               for left_out in range(2 ** n - 1)]
    groups = (profiles.groupBy(*names).agg(F.count(F.lit(1)).alias("same"))
              .cube(*names).agg(F.sum("same").alias("users"), F.grouping_id().alias("left_out")))
    counted = groups.groupBy("left_out").agg(
        F.count(F.lit(1)).alias("groups"), F.count_if(F.col("users") == 1).alias("unique_users"),
        F.sum(F.when(F.col("users") < SMALL_GROUP, F.col("users"))).alias("small_users"))
    sets = profiles.sparkSession.createDataFrame([(",".join(c), i) for c, i in subsets], "attributes string, left_out long")
    return sets.join(counted, "left_out", "left").select(
        "attributes", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("groups", "unique_users", "small_users")])

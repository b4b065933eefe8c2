"""Reporting jobs over the stored vault tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultweave.model import VAULT_TABLES
from vaultweave.operators import reports, star
from vaultweave.session import new_run_folder
from vaultweave.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def current_user_profile(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored profile state per user, with the user's id."""
    return reports.current_user_profile(_t(spark, root, "sat_user_profile"), _t(spark, root, "hub_user"))


def platform_current_version(spark: SparkSession, root: str) -> DataFrame:
    """Current version and stability of every hub platform."""
    return reports.platform_current_version(_t(spark, root, "hub_platform"), _t(spark, root, "sat_platform"))


def sat_platform_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Platform satellite rows whose platform is missing from the hub."""
    return reports.sat_platform_orphans(_t(spark, root, "sat_platform"), _t(spark, root, "hub_platform"))


def link_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Link rows whose non-null hub keys have no hub row."""
    return reports.link_orphans(
        _t(spark, root, "t_link_user_login"),
        _t(spark, root, "t_link_user_action"),
        _t(spark, root, "hub_user"),
        _t(spark, root, "hub_platform"),
        _t(spark, root, "hub_content"),
    )


def users_without_profile(spark: SparkSession, root: str) -> DataFrame:
    """Hub users without any profile satellite row."""
    return reports.users_without_profile(_t(spark, root, "hub_user"), _t(spark, root, "sat_user_profile"))


def user_id_spellings(spark: SparkSession, root: str) -> DataFrame:
    """User ids stored under several hash keys."""
    return reports.user_id_spellings(_t(spark, root, "hub_user"))


def daily_logins_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Daily logins and distinct users per platform."""
    return reports.daily_logins_by_platform(_t(spark, root, "t_link_user_login"), _t(spark, root, "hub_platform"))


def top_content(spark: SparkSession, root: str) -> DataFrame:
    """Ten most acted-on content items per action type."""
    return reports.top_content(_t(spark, root, "t_link_user_action"), _t(spark, root, "hub_content"))


def user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: logins, actions, distinct content and activity span."""
    return reports.user_activity_summary(
        _t(spark, root, "t_link_user_login"), _t(spark, root, "t_link_user_action"), _t(spark, root, "hub_user")
    )


def login_profile_pit(spark: SparkSession, root: str) -> DataFrame:
    """Each stored login with the profile state known at its event time."""
    return reports.login_profile_pit(_t(spark, root, "t_link_user_login"), _t(spark, root, "sat_user_profile"))


def approx_distinct_content(spark: SparkSession, root: str) -> DataFrame:
    """Sketched distinct content items per action type in the stored action link."""
    from pyspark.sql import functions as F

    from vaultweave.operators.approx import distinct_with_exact_small

    rows = _t(spark, root, "t_link_user_action").where(
        F.col("action_type").isNotNull() & F.col("content_hk").isNotNull()
    )
    return distinct_with_exact_small(rows, "action_type", "content_hk", "items")


def approx_top_content(spark: SparkSession, root: str) -> DataFrame:
    """Content items with at least one percent of stored actions, from mergeable summaries."""
    from vaultweave.operators.approx import heavy_hitters

    return heavy_hitters(_t(spark, root, "t_link_user_action"), "content_hk")


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each user's stored logins and actions, split by pauses of more than 30 minutes."""
    return reports.user_sessions(read_table(spark, root, "t_link_user_login"), read_table(spark, root, "t_link_user_action"))


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each week's new users who came back in each later week."""
    return reports.weekly_retention(read_table(spark, root, "t_link_user_login"), read_table(spark, root, "t_link_user_action"))


def reporting_star(spark: SparkSession, root: str) -> DataFrame:
    """Write dimensions and facts for reporting tools, and return the facts as written."""
    folder, tables = new_run_folder(spark, "reporting_star"), {t: read_table(spark, root, t) for t in VAULT_TABLES}
    star.dimension(tables["hub_user"], tables["sat_user_profile"], "user_hk", star.USER_STATE).write.parquet(f"{folder}/dim_user")
    star.dimension(tables["hub_platform"], tables["sat_platform"], "platform_hk", star.PLATFORM_STATE).write.parquet(f"{folder}/dim_platform")
    tables["hub_content"].select("content_hk", "content_id").write.parquet(f"{folder}/dim_content")
    facts = star.facts(tables)
    facts.write.partitionBy("fact").parquet(f"{folder}/facts")
    return spark.read.schema(facts.schema).parquet(f"{folder}/facts").select(*facts.columns)

"""Table schemas and the declarative model of the vault.

Every loader works from a spec that names where its key and attributes come from in a
parsed stage row (see :mod:`vaultweave.operators.stage`). The preset :data:`EVENT_VAULT`
describes the user-event vault: three hubs, two transactional links and two satellites.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

# Far-future end of an open validity interval.
END_OF_TIME = "9999-12-31 00:00:00"

# Event types the loaders route, matched exactly (case and white space matter).
LOGIN = "LOGIN"
ACTION = "ACTION"
PROFILE_UPDATE = "PROFILE_UPDATE"
PLATFORM_UPDATE = "PLATFORM_UPDATE"
ROUTED_TYPES = (LOGIN, ACTION, PROFILE_UPDATE, PLATFORM_UPDATE)
TYPE_NAMES = ROUTED_TYPES

# Longest text each bounded column holds.
MAX_NAME = 50
MAX_LEVEL = 20
MAX_CITY = 50
MAX_VERSION = 20

SCHEMAS: dict[str, str] = {
    "stg_events": (
        "id BIGINT, event_type STRING, payload STRING, event_dts TIMESTAMP_NTZ, "
        "load_dts TIMESTAMP_NTZ, is_processed BOOLEAN, batch_id BIGINT"
    ),
    "hub_user": "user_hk STRING, user_id INT, load_dts TIMESTAMP_NTZ, rec_src STRING",
    "hub_content": "content_hk STRING, content_id INT, load_dts TIMESTAMP_NTZ, rec_src STRING",
    "hub_platform": "platform_hk STRING, platform_name STRING, load_dts TIMESTAMP_NTZ, rec_src STRING",
    "t_link_user_login": (
        "login_hk STRING, user_hk STRING, platform_hk STRING, event_dts TIMESTAMP_NTZ, "
        "load_dts TIMESTAMP_NTZ, rec_src STRING"
    ),
    "t_link_user_action": (
        "action_hk STRING, user_hk STRING, content_hk STRING, action_type STRING, "
        "action_value STRING, event_dts TIMESTAMP_NTZ, load_dts TIMESTAMP_NTZ, rec_src STRING"
    ),
    "sat_user_profile": (
        "user_hk STRING, hash_diff STRING, subscription_level STRING, city STRING, "
        "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, is_active BOOLEAN"
    ),
    "sat_platform": (
        "platform_hk STRING, hash_diff STRING, current_version STRING, is_stable BOOLEAN, "
        "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, is_active BOOLEAN"
    ),
    "rejects": "id BIGINT, reason STRING",
    "topic_records": (
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "timestamp TIMESTAMP, timestampType INT"
    ),
    "outbox_events": (
        "event_id STRING, event_type STRING, event_ts TIMESTAMP_NTZ, user_id BIGINT, "
        "platform STRING, content_id BIGINT, action_type STRING, action_value DOUBLE, "
        "subscription_level STRING, city STRING, version STRING, is_stable BOOLEAN"
    ),
}

HUBS = ("hub_user", "hub_platform", "hub_content")
LINKS = ("t_link_user_login", "t_link_user_action")
SATELLITES = ("sat_user_profile", "sat_platform")
VAULT_TABLES = HUBS + LINKS + SATELLITES


def schema(name: str) -> StructType:
    """The Spark schema of a named table."""
    return StructType.fromDDL(SCHEMAS[name])


def columns(name: str) -> list[str]:
    return [f.name for f in schema(name).fields]


@dataclass(frozen=True)
class HubSpec:
    """A hub: one row per business key, keyed by the MD5 of the key's text.

    ``field`` is the payload field holding the key; ``kind`` is ``"id"`` for 32-bit integer
    keys or ``"name"`` for text keys of at most ``MAX_NAME`` characters.
    """

    table: str
    hk: str
    field: str
    value_column: str
    kind: str


@dataclass(frozen=True)
class LinkSpec:
    """A transactional link: one row per event of ``event_type``, keyed by its event id."""

    table: str
    hk: str
    event_type: str
    hub_keys: tuple[tuple[str, str], ...]
    attributes: tuple[tuple[str, str], ...] = field(default=())


@dataclass(frozen=True)
class SatelliteSpec:
    """A satellite: states of a parent hub key, fingerprinted by a hash diff."""

    table: str
    parent_hk: str
    parent_field: str
    event_type: str
    attributes: tuple[tuple[str, str], ...]


USER_HUB = HubSpec("hub_user", "user_hk", "user_id", "user_id", "id")
PLATFORM_HUB = HubSpec("hub_platform", "platform_hk", "platform", "platform_name", "name")
CONTENT_HUB = HubSpec("hub_content", "content_hk", "content_id", "content_id", "id")

LOGIN_LINK = LinkSpec(
    "t_link_user_login", "login_hk", LOGIN, (("user_hk", "user_id"), ("platform_hk", "platform"))
)
ACTION_LINK = LinkSpec(
    "t_link_user_action",
    "action_hk",
    ACTION,
    (("user_hk", "user_id"), ("content_hk", "content_id")),
    (("action_type", "action_type"), ("action_value", "action_value")),
)

PROFILE_SAT = SatelliteSpec(
    "sat_user_profile",
    "user_hk",
    "user_id",
    PROFILE_UPDATE,
    (("subscription_level", "subscription_level"), ("city", "city")),
)
PLATFORM_SAT = SatelliteSpec(
    "sat_platform",
    "platform_hk",
    "platform",
    PLATFORM_UPDATE,
    (("current_version", "version"), ("is_stable", "is_stable")),
)


@dataclass(frozen=True)
class VaultSpec:
    hubs: tuple[HubSpec, ...]
    links: tuple[LinkSpec, ...]
    satellites: tuple[SatelliteSpec, ...]


EVENT_VAULT = VaultSpec(
    (USER_HUB, PLATFORM_HUB, CONTENT_HUB), (LOGIN_LINK, ACTION_LINK), (PROFILE_SAT, PLATFORM_SAT)
)

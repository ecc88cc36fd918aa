"""The 39 feature groups, declared as data.

Each group is one of four patterns:

* ``hour``     fixed one-hot of the UTC hour of day, 24 slots, no lookup
* ``onehot``   one key looked up in a vocabulary file; a miss takes the unseen slot V+1
* ``multihot`` a set of keys looked up in a vocabulary file; one entry per distinct found key,
               the unseen slot only when nothing matched
* ``rate``     one key looked up in a historical-rate file; bucketed into ``rate_buckets``
               slots, or a single raw-rate feature when ``rate_buckets`` <= 1

The order of ``GROUPS`` fixes the global index layout (note the city rate precedes the city
one-hot).  Switch names (``<switch>HandlerSwitch`` in a settings profile) and lookup file names
are those existing settings and lookup files use.  Users add their own groups with
``CustomGroup`` (see ``viewrate.operators.encode``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewrate.functions import keys as K

HOUR, ONEHOT, MULTIHOT, RATE = "hour", "onehot", "multihot", "rate"
RATE_FILE_SUFFIX = "VTR.conf"


@dataclass(frozen=True)
class Group:
    group_id: str
    name: str
    switch: str
    kind: str
    lookup_file: str | None
    # Builds the lookup key from an impressions frame that has ``hour_text``: a string for
    # one-hot and rate groups, an array of strings for multi-hot groups.
    key: Callable[[], Column] | None
    # The most keys a multi-hot group can emit per row, when that is bounded.
    max_keys: int | None = None

    @property
    def switch_property(self) -> str:
        return f"{self.switch}HandlerSwitch"


def _c(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


def _x(*names: str) -> Callable[[], Column]:
    return lambda: K.cross(*[F.col(n) for n in names])


def _taxonomy() -> Column:
    return K.taxonomy(F.col("ad_category"), F.col("ad_industry"), F.col("ad_sub_industry"))


def _crossed_taxonomy(prefix: str) -> Callable[[], Column]:
    return lambda: K.crossed_taxonomy(F.col(prefix), F.col("ad_category"), F.col("ad_industry"),
                                      F.col("ad_sub_industry"))


def _ad_pref_hits() -> Column:
    return K.hits(F.col("user_ad_industries"), F.col("ad_category"), F.col("ad_industry"),
                  F.col("ad_sub_industry")).cast("string")


def _channel_pref_hits() -> Column:
    return K.hits(F.col("user_channels"), F.col("channel"), F.col("sub_channel")).cast("string")


# Group id, query name, settings switch (before "HandlerSwitch"), pattern, lookup file, key.
GROUPS: list[Group] = [
    Group("F01", "feat_hour", "timestamp", HOUR, None, None),
    Group("F02", "feat_hour_channel", "timeChannel", ONEHOT, "cpv_timeStamp_channel.conf", _x("hour_text", "channel")),
    Group("F03", "feat_hour_client", "timeClientType", ONEHOT, "cpv_timeStamp_clientType.conf", _x("hour_text", "client_type")),
    Group("F04", "feat_hour_device", "timeDeviceType", ONEHOT, "cpv_timeStamp_deviceType.conf", _x("hour_text", "device_type")),
    Group("F05", "feat_hour_os", "timeOSType", ONEHOT, "cpv_timeStamp_osType.conf", _x("hour_text", "os_type")),
    Group("F06", "feat_channel", "channel", ONEHOT, "cpv_channel.conf", _c("channel")),
    Group("F07", "feat_os", "osType", ONEHOT, "cpv_osType.conf", _c("os_type")),
    Group("F08", "feat_device", "deviceType", ONEHOT, "cpv_deviceType.conf", _c("device_type")),
    Group("F09", "feat_creative_length", "ideaLength", ONEHOT, "cpv_ideaLength.conf", _c("length_key")),
    Group("F10", "feat_taxonomy", "ideaIndustryAndSub", MULTIHOT, "cpv_ideaIndustryAndSub.conf", _taxonomy, 3),
    Group("F11", "feat_ad_pref_match", "prefAdIndustryMatched", ONEHOT, "cpv_prefAdIndustryMatched.conf", _ad_pref_hits),
    Group("F12", "feat_ad_prefs", "userAdPref", MULTIHOT, "cpv_userAdIndustrys.conf", lambda: K.tags(F.col("user_ad_industries"))),
    Group("F13", "feat_channel_pref_match", "prefChannelMatched", ONEHOT, "cpv_prefChannelMatched.conf", _channel_pref_hits),
    Group("F14", "feat_channel_prefs", "userChannelPref", MULTIHOT, "cpv_channel.conf", lambda: K.tags(F.col("user_channels"))),
    Group("F15", "feat_sex", "sex", ONEHOT, "cpv_userSex.conf", _c("user_sex")),
    Group("F16", "feat_sex_taxonomy", "sexIdeaIndustryAndSub", MULTIHOT, "cpv_sexIdeaIndustryAndSub.conf", _crossed_taxonomy("user_sex"), 3),
    Group("F17", "feat_age", "age", ONEHOT, "cpv_userAge.conf", _c("user_age")),
    Group("F18", "feat_age_taxonomy", "ageIdeaIndustryAndSub", MULTIHOT, "cpv_ageIdeaIndustryAndSub.conf", _crossed_taxonomy("user_age"), 3),
    Group("F19", "feat_sex_age", "sexAge", ONEHOT, "cpv_userSex_userAge.conf", _x("user_sex", "user_age")),
    Group("F20", "feat_creative", "idea", ONEHOT, "cpv_ideaId.conf", _c("creative_id")),
    Group("F21", "feat_creative_rate", "ideaVTR", RATE, "cpv_ideaIdVTR.conf", _c("creative_id")),
    Group("F22", "feat_slot_client", "adxPIdClientType", ONEHOT, "cpv_adxPId_clientType.conf", _x("slot_id", "client_type")),
    Group("F23", "feat_slot_client_rate", "adxPIdClientTypeVTR", RATE, "cpv_adxPId_clientTypeVTR.conf", _x("slot_id", "client_type")),
    Group("F24", "feat_city_rate", "cityVTR", RATE, "cpv_cityIdVTR.conf", _c("city_id")),
    Group("F25", "feat_city", "city", ONEHOT, "cpv_cityId.conf", _c("city_id")),
    Group("F26", "feat_video", "videoId", ONEHOT, "cpv_videoId.conf", _c("video_id")),
    Group("F27", "feat_video_rate", "videoIdVTR", RATE, "cpv_videoIdVTR.conf", _c("video_id")),
    Group("F28", "feat_video_creative", "videoIdIdeaId", ONEHOT, "cpv_videoId_ideaId.conf", _x("video_id", "creative_id")),
    Group("F29", "feat_video_creative_rate", "videoIdIdeaIdVTR", RATE, "cpv_videoId_ideaIdVTR.conf", _x("video_id", "creative_id")),
    Group("F30", "feat_sub_channel", "subChannel", ONEHOT, "cpv_subChannel.conf", _c("sub_channel")),
    Group("F31", "feat_sub_channel_rate", "subChannelVTR", RATE, "cpv_subChannelVTR.conf", _c("sub_channel")),
    Group("F32", "feat_sub_channel_sub_industry", "subChannelAdSubIndustry", ONEHOT, "cpv_subChannel_adSubIndustry.conf", _x("sub_channel", "ad_sub_industry")),
    Group("F33", "feat_sub_channel_sub_industry_rate", "subChannelAdSubIndustryVTR", RATE, "cpv_subChannel_adSubIndustryVTR.conf", _x("sub_channel", "ad_sub_industry")),
    Group("F34", "feat_channel_industry", "channelAdIndustry", ONEHOT, "cpv_channel_adIndustry.conf", _x("channel", "ad_industry")),
    Group("F35", "feat_channel_industry_rate", "channelAdIndustryVTR", RATE, "cpv_channel_adIndustryVTR.conf", _x("channel", "ad_industry")),
    Group("F36", "feat_slot_sub_channel", "adxPIdSubChannel", ONEHOT, "cpv_adxPId_subChannel.conf", _x("slot_id", "sub_channel")),
    Group("F37", "feat_slot_sub_channel_rate", "adxPIdSubChannelVTR", RATE, "cpv_adxPId_subChannelVTR.conf", _x("slot_id", "sub_channel")),
    Group("F38", "feat_slot_channel", "adxPIdChannel", ONEHOT, "cpv_adxPId_channel.conf", _x("slot_id", "channel")),
    Group("F39", "feat_slot_channel_rate", "adxPIdChannelVTR", RATE, "cpv_adxPId_channelVTR.conf", _x("slot_id", "channel")),
]

GROUPS_BY_ID = {g.group_id: g for g in GROUPS}
GROUPS_BY_NAME = {g.name: g for g in GROUPS}
RATE_GROUP_IDS = [g.group_id for g in GROUPS if g.kind == RATE]
VOCABULARY_FILES = sorted({g.lookup_file for g in GROUPS if g.kind in (ONEHOT, MULTIHOT)})
RATE_FILES = sorted({g.lookup_file for g in GROUPS if g.kind == RATE})


def group(ref: str) -> Group:
    """A group by id (``F06``) or query name (``feat_channel``)."""
    return GROUPS_BY_ID.get(ref) or GROUPS_BY_NAME[ref]


def first_reader(lookup_file: str) -> Group:
    """The first group, in layout order, that reads ``lookup_file``; it defines the file's keys."""
    return next(g for g in GROUPS if g.lookup_file == lookup_file)


def key_table(lookup_file: str) -> str:
    """The vocabulary file whose keys ``lookup_file`` shares: a rate file's own vocabulary, else itself."""
    return lookup_file.removesuffix(RATE_FILE_SUFFIX) + ".conf" if lookup_file.endswith(RATE_FILE_SUFFIX) else lookup_file

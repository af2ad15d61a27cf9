"""Report parameters.

Every literal the weekly cohort report depends on lives here, so a team can
change a threshold or add a network without touching the transformations.
"""

from __future__ import annotations

from dataclasses import dataclass

# Networks whose installs are not bought video traffic; the report drops
# their cohort rows before anything else is computed.
EXCLUDED_NETWORKS: tuple[str, ...] = (
    "Untrusted Devices",
    "Organic",
    "Off-Facebook Installs",
    "Facebook Installs",
    "Instagram Installs",
    "Facebook Messenger Installs",
    "Owned:Web",
    "Owned:HBO",
    "Earned:Social",
    "Google Organic Search",
    "Adwords UAC Installs",
    "Apple Search Ads",
    "Paid:Video:AppOnBoard",
)

# Spend aggregator source name -> attribution tracker network name.
# Any source not listed maps to null.
SOURCE_TO_NETWORK: tuple[tuple[str, str], ...] = (
    ("Vungle", "Paid:Video:Vungle"),
    ("Unity Ads", "Paid:Video:Unity"),
    ("AdColony", "Paid:Video:AdColony"),
    ("SupersonicAds", "Paid:Video:Supersonic"),
    ("AppLovin", "Paid:Video:AppLovin"),
    ("TapJoy", "Paid:Video:TapJoy"),
)

VUNGLE = "Paid:Video:Vungle"
UNITY = "Paid:Video:Unity"
ADCOLONY = "Paid:Video:AdColony"
SUPERSONIC = "Paid:Video:Supersonic"
APPLOVIN = "Paid:Video:AppLovin"

# Marker text that makes a Vungle campaign keep everything up to its last '_'.
VUNGLE_LONG_NAME_MARKER = "Forge of Empires"

# Prefixes the spend aggregator puts in front of AdColony campaign names,
# by platform. The iOS prefix ends in two spaces, the Android one in one.
ADCOLONY_PREFIXES: tuple[tuple[str, str], ...] = (
    ("iOS", "Game of Thrones: Conquest iOS  "),
    ("android", "Game of Thrones: Conquest Android "),
)

IOS = "iOS"
ANDROID = "android"

# Networks unioned into the "all video channels" view.
ALL_VIDEO_CHANNELS: tuple[str, ...] = (VUNGLE, UNITY, ADCOLONY, SUPERSONIC)

# Networks the report slices one by one for a focused look.
SLICED_NETWORKS: tuple[str, ...] = (VUNGLE, UNITY, ADCOLONY, SUPERSONIC, APPLOVIN)

DATE_FORMAT = "yyyy-MM-dd"


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of the weekly cohort report.

    The defaults reproduce the report as the marketing team runs it.
    """

    excluded_networks: tuple[str, ...] = EXCLUDED_NETWORKS
    source_to_network: tuple[tuple[str, str], ...] = SOURCE_TO_NETWORK
    milestone_days: tuple[int, ...] = (0, 3, 7)
    # (net revenue horizon N, cohort day whose size divides it) -> dN_arpu
    revenue_horizons: tuple[tuple[int, int], ...] = ((1, 0), (3, 3), (7, 7))
    net_revenue_share: float = 0.7
    d7_share_of_d180: float = 0.08
    purchase_min_size: int = 50
    bid_min_size: int = 100
    ron_max_size: int = 50
    low_bid_multiple: float = 0.75
    high_bid_multiple: float = 1.25
    date_formats: tuple[str, ...] = (DATE_FORMAT,)
    all_video_channels: tuple[str, ...] = ALL_VIDEO_CHANNELS
    vungle_marker: str = VUNGLE_LONG_NAME_MARKER
    adcolony_prefixes: tuple[tuple[str, str], ...] = ADCOLONY_PREFIXES
    # Largest dimension table (rows) the job will broadcast to every task.
    broadcast_max_rows: int = 100_000


DEFAULT_CONFIG = ReportConfig()

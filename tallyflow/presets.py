"""Rule sets for the cleaning and reporting jobs.

A :class:`Rules` value holds everything that is specific to one data publisher:
which code texts are corrupt, which codes are remapped, which names are fixed,
the report cutoff and the ranking depth.  ``NATIONAL`` is the rule set of the
national daily snapshot feeds.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CodeOverride:
    """Set the code to ``code`` when the raw name and date key match exactly."""

    name: str
    date_key: str
    code: str


@dataclass(frozen=True)
class Rules:
    # Raw code texts that mark a corrupt record (compared exactly, untrimmed).
    sentinel_codes: tuple[str, ...] = ("00",)
    # Exact raw code text -> replacement code text (merged territories).
    code_remaps: dict[str, str] = field(default_factory=dict)
    # Name-and-day overrides applied after the remaps (first match wins).
    code_overrides: tuple[CodeOverride, ...] = ()
    # A name ending in this marker is cut before its first occurrence.
    footnote_marker: str = "*"
    # Exact, case-sensitive name replacements.
    name_fixes: dict[str, str] = field(default_factory=dict)
    # Longest name the clean table stores.
    max_name_length: int = 255
    # Manifest aliases: a day-first key whose file also serves the ISO key.
    manifest_aliases: dict[str, str] = field(default_factory=dict)
    # Monthly report keeps dates strictly after this day.
    report_cutoff: str = "2020-07-31"
    # Rankings keep dense ranks 1..top_n.
    top_n: int = 10
    # Column name of the yearly recoveries total (spelling kept from the
    # published report format).
    recovered_total_name: str = "total_recoverd"


# National feeds: code 00 is a corrupt sentinel; East Fenmark (25) was merged
# into code 26; on 2022-01-12 Andovar Plains was published under the wrong code
# and belongs to 28.  Name fixes: misspellings and renamed or merged regions.
NATIONAL = Rules(
    sentinel_codes=("00",),
    code_remaps={"25": "26"},
    code_overrides=(CodeOverride(name="Andovar Plains", date_key="2022-01-12", code="28"),),
    footnote_marker="*",
    name_fixes={
        "Corvalle Hils": "Corvalle Hills",
        "Old Tarrow": "Tarrow",
        "East Fenmark": "Fenmark Union",
        "West Fenmark": "Fenmark Union",
        "Karovssa": "Karvossa",
        "Telmarsh": "Tellmarsh",
    },
    max_name_length=255,
    manifest_aliases={"28-07-2020": "2020-07-28"},
    report_cutoff="2020-07-31",
    top_n=10,
    recovered_total_name="total_recoverd",
)

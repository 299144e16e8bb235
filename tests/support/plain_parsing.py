"""Pure-Python, DOM-based reference implementation of ingestion, used to verify the Spark results."""

import hashlib
import io
import math
import re
import zipfile
from collections import Counter
from dataclasses import dataclass, field
from datetime import date
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from formbook.functions.racing import CLASS_KEYWORDS
from tests.support.tables import read_rows

STATUSES = ("parsed", "skipped_country", "failed", "ignored")
NON_FAILURE_STATUS_BY_REASON = {
    None: "parsed",
    "name": "ignored",
    "no_xml": "ignored",
    "track": "skipped_country",
}
RACE = ("race_date", "track_code", "race_number")


class FileRejectedError(Exception):
    """Raised when a file is rejected. The message is the reason code."""


@dataclass
class DeliveredFile:
    """A source file and its parse result. ``races`` holds ``(race dict, list of runner dicts)`` pairs."""

    origin: dict
    name: str
    track_code: str | None = None
    race_date: date | None = None
    reason: str | None = None
    races: list = field(default_factory=list)

    @property
    def status(self):
        return NON_FAILURE_STATUS_BY_REASON.get(self.reason, "failed")

    @property
    def card(self):
        return {"race_date": self.race_date, "track_code": self.track_code}

    @property
    def rows(self):
        entries = [race | runner for race, runners in self.races for runner in runners]
        return [
            self.origin | {"entry_idx": i} | self.card | row
            for i, row in enumerate(entries)
        ]

    def read(self, date_str, track_code, is_usa, parse_races):
        self.track_code = track_code.upper()
        try:
            self.race_date = date(
                int(date_str[:4]), int(date_str[4:6]), int(date_str[6:])
            )
        except ValueError:
            self.reason = "date"
        if not is_usa:
            self.reason = "track"
        try:
            self.races = [] if self.reason else parse_races()
        except FileRejectedError as error:
            self.reason = str(error)
        return self


def find_children(node, tag):
    return [child for child in node.childNodes if child.nodeName == tag] if node else []


def find_child(node, tag):
    return next(iter(find_children(node, tag)), None)


def text(node, tag):
    element = find_child(node, tag)
    children = element.childNodes if element else []
    return (
        "".join(
            child.data for child in children if isinstance(child, minidom.Text)
        ).strip()
        or None
    )


def parse_number(value):
    try:
        return (
            float(value) if math.isfinite(float(value)) and "_" not in value else None
        )
    except (TypeError, ValueError):
        return None


def race_number(value):
    try:
        return int(value)
    except ValueError:
        raise FileRejectedError("race_number") from None


def parse_xml_root(content):
    try:
        return minidom.parseString(content or "").documentElement
    except ExpatError:
        raise FileRejectedError("xml") from None


def unzip(content):
    """Return ``(info, content)`` for each member, or None if the input is not a valid ZIP."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None

    def read_member(info):
        try:
            return archive.read(info)
        except zipfile.BadZipFile:
            return None

    return [(info, read_member(info)) for info in archive.infolist()]


def find_first_xml(members):
    for info, data in members:
        if info.filename.lower().endswith(".xml"):
            return info.filename, data
    return None, None


def chart_races(content):
    races = (
        race
        for race in find_children(parse_xml_root(content), "RACE")
        if text(race, "BREED") == "TB"
    )
    return [
        (parse_race_conditions(race), list(map(runner, find_children(race, "ENTRY"))))
        for race in races
    ]


def parse_race_conditions(race):
    race_type = (text(race, "TYPE") or "").upper()
    distance = parse_number(text(race, "DISTANCE"))
    units_per_furlong = {"F": 100, "Y": 220}.get(text(race, "DIST_UNIT"))
    matched_classes = [
        name
        for name, keywords in CLASS_KEYWORDS.items()
        if re.search("|".join(keywords), race_type)
    ]
    text_fields = (
        "breed age_restrictions about_dist_flag course_id surface weather post_time"
    )
    return {
        "race_number": race_number(race.getAttribute("NUMBER")),
        "race_type_text": text(race, "TYPE"),
        "race_class": [*matched_classes, "Other"][0],
        "distance_furlongs": (
            distance / units_per_furlong
            if units_per_furlong and distance is not None
            else None
        ),
        "track_condition": text(race, "TRK_COND"),
        "field_size": len(find_children(race, "ENTRY")),
        **{name: text(race, name.upper()) for name in text_fields.split()},
        **{
            name: parse_number(text(race, name.upper()))
            for name in ("purse", "class_rating")
        },
    }


def runner(node):
    final_calls = [
        call
        for call in find_children(node, "POINT_OF_CALL")
        if call.getAttribute("WHICH") == "FINAL"
    ]
    final_call = [*final_calls, None][0]
    outcome_fields = "official_fin speed_rating finish_time dollar_odds win_payoff"
    row = {
        "horse_name": text(node, "NAME"),
        "sex": text(find_child(node, "SEX"), "CODE"),
        "post_final_call_pos": parse_number(text(final_call, "POSITION")),
        "post_final_call_lengths": parse_number(text(final_call, "LENGTHS")),
        **{name: text(node, name.upper()) for name in ("program_num", "meds", "equip")},
        **{
            name: parse_number(text(node, name.upper()))
            for name in ("post_pos", "weight", "age", "claim_price")
        },
        **{
            f"post_{name}": parse_number(text(node, name.upper()))
            for name in outcome_fields.split()
        },
    }
    for role in ("jockey", "trainer"):
        person = find_child(node, role.upper())
        name_parts = filter(
            None, [text(person, "FIRST_NAME"), text(person, "LAST_NAME")]
        )
        row |= {
            f"{role}_key": text(person, "KEY"),
            f"{role}_name": person and " ".join(name_parts),
        }
    return row


def parse_card_races(content):
    members = unzip(content)
    if members is None:
        raise FileRejectedError("zip")
    name, data = find_first_xml(members)
    if name is None:
        raise FileRejectedError("no_xml")
    return [
        (
            {"race_number": race_number(text(race, "RaceNumber"))},
            [
                {
                    "horse_name": text(find_child(starter, "Horse"), "HorseName"),
                    "program_num": text(starter, "ProgramNumber"),
                    "morning_line_odds_text": text(starter, "Odds"),
                }
                for starter in find_children(race, "Starters")
            ],
        )
        for race in find_children(parse_xml_root(data), "Race")
        if text(race, "RaceNumber")
    ]


def parse_odds_columns(odds_text):
    match [parse_number(part) for part in (odds_text or "").split("/", 1)]:
        case [value]:
            odds = value
        case [float(profit), float(stake)] if stake:
            odds = profit / stake + 1
        case _:
            odds = None
    implied_prob = 1 / odds if odds else None
    return {
        "morning_line_decimal_odds": odds,
        "morning_line_implied_prob": implied_prob,
    }


def sha256(content):
    return None if content is None else hashlib.sha256(content).hexdigest()


def count_statuses(files):
    status_counts = Counter(file.status for file in files)
    return {
        "members": len(files),
        **{status: status_counts[status] for status in STATUSES},
    }


class Deliveries:
    """Parse the source files in a data folder. Each public method returns the expected rows of the same-named query."""

    def __init__(self, folder):
        self._folder = folder
        track_rows = read_rows(folder, "track_codes")
        usa_codes = (row["track_code"] for row in track_rows if row["country"] == "USA")
        self._usa = {code.upper() for code in usa_codes if code is not None}
        self._archives = {
            source: {
                row["archive_id"]: unzip(row["zip_bytes"])
                for row in read_rows(folder, table_name)
            }
            for source, table_name in (
                ("charts", "result_archives"),
                ("cards", "card_archives"),
            )
        }
        self._files = {
            source: [
                parse_file(origin, info.filename, data)
                for origin, info, data in self._members(source)
            ]
            for source, parse_file in (("charts", self._chart), ("cards", self._card))
        }
        documents_by_id = {
            row["doc_id"]: row for row in read_rows(folder, "chart_documents")
        }
        self._documents = [
            self._chart({"doc_id": doc_id}, row["file_name"], row["xml_text"])
            for doc_id, row in sorted(documents_by_id.items())
        ]

    def _members(self, source):
        for archive_id, members in sorted(self._archives[source].items()):
            for index, member in enumerate(members or []):
                yield {"archive_id": archive_id, "member_idx": index}, *member

    def _chart(self, origin, name, content):
        match = re.fullmatch(r"(?s:.*/)?([A-Za-z0-9]+)([0-9]{8})tch\.xml", name)
        if not match:
            return DeliveredFile(origin, name, reason="name")
        is_usa = match[1].upper() in self._usa
        return DeliveredFile(origin, name).read(
            match[2], match[1], is_usa, lambda: chart_races(content)
        )

    def _card(self, origin, name, content):
        pattern = r"(?s:.*/)?SIMD([0-9]{8})([A-Za-z0-9]+)_([A-Za-z]{2,3})(\.xml)?\.zip"
        match = re.fullmatch(pattern, name)
        if not match:
            return DeliveredFile(origin, name, reason="name")
        is_usa = match[2].upper() in self._usa and match[3].upper() == "USA"
        return DeliveredFile(origin, name).read(
            match[1], match[2], is_usa, lambda: parse_card_races(content)
        )

    def _audit(self, source, count_column):
        return [
            file.origin
            | file.card
            | {
                "member_name": file.name,
                "status": file.status,
                count_column: len(file.rows),
            }
            for file in self._files[source]
        ]

    def archive_member_manifest(self):
        rows = []
        for source in self._archives:
            for origin, info, content in self._members(source):
                inner_name, inner_content = find_first_xml(unzip(content) or [])
                member = {"member_name": info.filename, "size_bytes": info.file_size}
                digests = {
                    "content_sha256": sha256(content),
                    "inner_sha256": sha256(inner_content),
                }
                names = {"source": source, "inner_name": inner_name}
                rows.append(names | origin | member | digests)
        return rows

    def chart_member_audit(self):
        return self._audit("charts", "entry_rows")

    def card_member_audit(self):
        return self._audit("cards", "starter_rows")

    def chart_file_census(self):
        files = self._files["charts"]
        counts_by_track = Counter(file.track_code for file in files if file.track_code)
        usa_file_count = sum(counts_by_track[track] for track in self._usa)
        totals = {
            "files_found": sum(file.name.lower().endswith("tch.xml") for file in files),
            "files_kept": usa_file_count,
            "files_dropped": counts_by_track.total() - usa_file_count,
        }
        return [
            {"track_code": track, "files": count, "is_usa": track in self._usa} | totals
            for track, count in counts_by_track.items()
        ]

    def chart_document_validation(self):
        return [
            file.origin
            | {"status": file.status, "reason": file.reason}
            | {"races": len(file.races), "entry_rows": len(file.rows)}
            for file in self._documents
        ]

    def chart_race_conditions(self):
        return [
            file.origin | {"race_idx": index} | file.card | race
            for file in self._documents
            for index, (race, _) in enumerate(file.races)
        ]

    def stream_chart_ingest(self):
        return [row for file in self._documents for row in file.rows]

    def chart_runner_details(self):
        columns = ("doc_id", "entry_idx", *RACE, *runner(None))
        return [
            {name: row[name] for name in columns} for row in self.stream_chart_ingest()
        ]

    def chart_entries_load(self):
        return [row for file in self._files["charts"] for row in file.rows]

    def card_starters(self):
        return [row for file in self._files["cards"] for row in file.rows]

    def morning_lines_load(self):
        first_row_by_key = {}
        for row in self.card_starters():
            first_row_by_key.setdefault(
                tuple(row[name] for name in (*RACE, "horse_name")), row
            )
        return [
            row | parse_odds_columns(row["morning_line_odds_text"])
            for row in first_row_by_key.values()
        ]

    def archive_etl_run(self):
        rows_by_source = {
            "charts": self.chart_entries_load(),
            "cards": self.morning_lines_load(),
        }
        return [
            {
                "source": source,
                "archives": len(self._archives[source]),
                "unreadable_archives": list(self._archives[source].values()).count(
                    None
                ),
                **count_statuses(self._files[source]),
                "rows_written": len(rows),
                "races": len({tuple(row[name] for name in RACE) for row in rows}),
                "first_date": min((row["race_date"] for row in rows), default=None),
                "last_date": max((row["race_date"] for row in rows), default=None),
                "usa_tracks": len(self._usa),
            }
            for source, rows in rows_by_source.items()
        ]

    def stream_archive_ingest(self):
        rows = []
        for archive_id, members in self._archives["charts"].items():
            files = [
                file
                for file in self._files["charts"]
                if file.origin["archive_id"] == archive_id
            ]
            rows_written = sum(len(file.rows) for file in files)
            archive = {"archive_id": archive_id, "readable": members is not None}
            rows.append(
                archive | count_statuses(files) | {"rows_written": rows_written}
            )
        return rows

    def chart_card_upsert(self):
        rows_by_card = {}
        for row in read_rows(self._folder, "race_entries"):
            origin = {"origin": "stored", "source_id": row["entry_id"], "entry_idx": 0}
            rows_by_card.setdefault((row["race_date"], row["track_code"]), []).append(
                row | origin
            )
        for file in self._documents:
            if file.status == "parsed":
                origin = {"origin": "document", "source_id": file.origin["doc_id"]}
                rows_by_card[file.race_date, file.track_code] = [
                    row | origin for row in file.rows
                ]
        columns = (
            *(
                "origin",
                "source_id",
                "entry_idx",
                *RACE,
                "horse_name",
                "jockey_key",
                "trainer_key",
            ),
            *("post_official_fin", "post_speed_rating", "post_win_payoff"),
        )
        return [
            {name: row[name] for name in columns}
            for rows in rows_by_card.values()
            for row in rows
        ]

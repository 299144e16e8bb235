"""Synthetic test data. All names, results and corrupt files are fictional."""

import io
import random
import zipfile
from datetime import UTC, date, datetime, time, timedelta
from xml.sax.saxutils import escape

RECEIVED_AT = datetime(2024, 1, 20, tzinfo=UTC)
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

TRACK_SHEET = [
    {
        "sheet_row": row,
        "country": country,
        "track_code": code,
        "track_name": name,
        "state_code": state,
    }
    for row, (country, code, name, state) in enumerate(
        [
            ("USA", "aaa", "Alder Downs", "NY"),
            ("USA", "AAA", "Alder Park", None),
            ("USA", "BB", "Birch Meadows", "KY"),
            ("CAN", "BB", "Birch Valley", "ON"),
            ("CAN", "CC", "Cedar Raceway", "ON"),
            ("usa", "DD", "Dune Fields", "CA"),
            ("USA", " EE", "Elm Oval", "CA"),
            ("USA", "F1", "Fir Track", "TX"),
            ("USA", None, "Nameless", "TX"),
            (None, "GG", "Stateless", None),
        ]
    )
]
VALID_ODDS = ["2/1", "9/5", "7/2", "6/1", "20/1"]
MALFORMED_ODDS = [
    "EVEN",
    "5/0",
    "3",
    "0",
    "5-2",
    " 9 / 2 ",
    "inf",
    "",
    None,
    "5/2/1",
    "1e999",
    "6f",
]


def make_entry(entry_id, day, finish=None, **values):
    """Build an entry for race 1 at track AAA on the given day of 2023. ``values`` override the defaults."""
    race_date = date(2023, 1, 1) + timedelta(day - 1)
    return {
        "entry_id": entry_id,
        "race_date": race_date,
        "track_code": "AAA",
        "race_number": 1,
        "post_official_fin": finish,
        "loaded_at": datetime.combine(race_date, time(23), UTC),
        **values,
    }


def make_zip(*members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def make_archive_rows(*contents, first_id=1):
    return [
        {
            "archive_id": archive_id,
            "archive_name": "a.zip",
            "zip_bytes": data,
            "received_at": RECEIVED_AT,
        }
        for archive_id, data in enumerate(contents, start=first_id)
    ]


def make_document(doc_id, file_name, xml_text):
    return {
        "doc_id": doc_id,
        "file_name": file_name,
        "xml_text": xml_text,
        "received_at": RECEIVED_AT,
    }


def xml_elements(**values):
    """Serialize keyword arguments as XML elements, skipping None values."""
    non_null_items = (
        (tag, value) for tag, value in values.items() if value is not None
    )
    return "".join(
        f"<{tag}>{escape(str(value))}</{tag}>" for tag, value in non_null_items
    )


def race_xml(*runners, number="1", breed="TB", conditions=""):
    entries = "".join(f"<ENTRY>{runner}</ENTRY>" for runner in runners)
    attribute = "" if number is None else f' NUMBER="{number}"'
    return f"<RACE{attribute}>{xml_elements(BREED=breed)}{conditions}{entries}</RACE>"


def chart_xml(*races):
    return f"<CHART>{''.join(races)}</CHART>"


def card_xml(*races):
    """Build pre-race card XML from ``(race number, [(horse, odds), ...])`` pairs."""
    race_elements = []
    for number, starters in races:
        starter_elements = (
            f"<Starters><Horse>{xml_elements(HorseName=horse)}</Horse>{xml_elements(Odds=odds)}</Starters>"
            for horse, odds in starters
        )
        race_elements.append(
            f"<Race>{xml_elements(RaceNumber=number)}{''.join(starter_elements)}</Race>"
        )
    return f"<Card>{''.join(race_elements)}</Card>"


FULL_RUNNER_XML = (
    xml_elements(
        NAME=" Paper Kite ",
        PROGRAM_NUM="1A",
        POST_POS=2,
        WEIGHT="+122.00",
        AGE=4,
        MEDS="L",
    )
    + f"<SEX>{xml_elements(CODE='G')}</SEX><EQUIP><![CDATA[b&f]]></EQUIP>{xml_elements(CLAIM_PRICE='1.2e+04')}"
    + f"<JOCKEY>{xml_elements(KEY='007', FIRST_NAME='Jo', LAST_NAME='Reed')}</JOCKEY>"
    + f"<TRAINER>{xml_elements(KEY='31', LAST_NAME='Moss')}</TRAINER>"
    + xml_elements(
        OFFICIAL_FIN=1,
        SPEED_RATING=80,
        FINISH_TIME=77.4,
        DOLLAR_ODDS=2.5,
        WIN_PAYOFF=7.0,
    )
    + f'<POINT_OF_CALL WHICH="final">{xml_elements(POSITION=2, LENGTHS=0.5)}</POINT_OF_CALL>'
    + f'<POINT_OF_CALL WHICH="FINAL">{xml_elements(POSITION=1, LENGTHS=1.5)}</POINT_OF_CALL>'
    + f'<POINT_OF_CALL WHICH="FINAL">{xml_elements(POSITION=9, LENGTHS=9)}</POINT_OF_CALL>'
)
MALFORMED_RUNNER_XML = (
    f"<LAST_RUN>{xml_elements(NAME='Decoy', OFFICIAL_FIN=1)}</LAST_RUN><JOCKEY/><AGE/><AGE>5</AGE>"
    + xml_elements(
        NAME=f"\tSl\xe9w & Tide{NO_BREAK_SPACE}\n",
        WEIGHT="n/a",
        POST_POS="6f",
        MEDS=" ",
    )
    + xml_elements(
        CLAIM_PRICE="1,200", SPEED_RATING="nan", FINISH_TIME="1e999", OFFICIAL_FIN=2
    )
)
FULL_CHART_XML = chart_xml(
    race_xml(
        FULL_RUNNER_XML,
        MALFORMED_RUNNER_XML,
        conditions=xml_elements(
            TYPE="Maiden Claiming", PURSE=20000, DISTANCE=650, DIST_UNIT="F"
        )
        + xml_elements(
            SURFACE="D", TRK_COND="FT", POST_TIME="1:05", ABOUT_DIST_FLAG=""
        ),
    ),
    race_xml(xml_elements(NAME="Other Breed"), number="2A", breed="QH"),
    "<!-- abandoned -->",
    race_xml(number="3"),
    race_xml(
        "",
        FULL_RUNNER_XML,
        number=" 010 ",
        breed=" TB\n",
        conditions=xml_elements(BREED="QH"),
    ),
)
FULL_CARD_XML = card_xml(
    (
        "1",
        [
            ("Paper Kite", "9/5"),
            ("Late Scratch", "20/1"),
            ("Paper Kite", "3/1"),
            (None, "EVEN"),
        ],
    ),
    (None, [("No Race", "2/1")]),
    ("", [("No Race", "2/1")]),
    (" 010 ", [(f"Sl\xe9w{NO_BREAK_SPACE}", " 9 / 2 "), (None, None), (None, "0")]),
)
INVALID_CHARTS = {
    "BB20230106tch.xml": FULL_CHART_XML[:-30],
    "BB20230107tch.xml": chart_xml(race_xml(FULL_RUNNER_XML), race_xml(number=None)),
    "BB20230108tch.xml": chart_xml(race_xml(FULL_RUNNER_XML, number="3.0")),
    "BB20230109tch.xml": FULL_CHART_XML + FULL_CHART_XML,
    "BB20230110tch.xml": "",
    "BB20230111tch.xml": chart_xml(race_xml("<NAME>A & B</NAME>")),
    "BB20231340tch.xml": FULL_CHART_XML,
    "BB00000101tch.xml": FULL_CHART_XML,
    "CC20231340tch.xml": FULL_CHART_XML,
    "DD20230105tch.xml": FULL_CHART_XML,
    "BB20230112TCH.XML": FULL_CHART_XML,
    "BB20230112tch.xml\n": FULL_CHART_XML,
    "._BB20230112tch.xml": FULL_CHART_XML,
}


def _encode_with_xml_declaration(text, encoding):
    return f'<?xml version="1.0" encoding="{encoding}"?>{text}'.encode(encoding)


def _make_zip_with_bad_checksum(name, data):
    """Build an uncompressed single-member ZIP, then corrupt one byte so the CRC check fails."""
    data = data.encode() if isinstance(data, str) else data
    valid_zip = make_zip((name, data), compression=zipfile.ZIP_STORED)
    return valid_zip.replace(data, data[:-1] + bytes([data[-1] ^ 1]))


def result_archives():
    bulk_zip = make_zip(
        ("2023/", ""),
        ("2023/aaa20230105tch.xml", FULL_CHART_XML),
        (
            "F120230105tch.xml",
            _encode_with_xml_declaration(FULL_CHART_XML, "ISO-8859-1"),
        ),
        ("BB20230102tch.xml", FULL_CHART_XML.encode("utf-8-sig")),
        ("BB20230103tch.xml", _encode_with_xml_declaration(FULL_CHART_XML, "UTF-16")),
        ("BB20230104tch.xml", FULL_CHART_XML.encode("latin-1")),
        ("BB20230105tch.xml", chart_xml()),
        ("l\xe9ame.txt", "notes"),
        *INVALID_CHARTS.items(),
    )
    bzip2_zip = make_zip(
        ("AAA20230105tch.xml", FULL_CHART_XML), compression=zipfile.ZIP_BZIP2
    )
    corrupt_zip = _make_zip_with_bad_checksum(
        "BB20230201tch.xml", FULL_CHART_XML + "\n\t"
    )
    return make_archive_rows(
        bulk_zip,
        None,
        b"",
        b"no zip",
        make_zip(),
        bzip2_zip,
        corrupt_zip,
        bulk_zip[:-40],
        b"stub" + bzip2_zip,
    )


def card_archives():
    card_zip = make_zip(
        ("notes.txt", ""), ("card.XML", FULL_CARD_XML), ("other.xml", card_xml())
    )
    revised_xml = card_xml(("1", [("Paper Kite", "50/1"), ("paper kite", "8/1")]))
    bulk_zip = make_zip(
        ("cards/SIMD20230105aaa_usa.zip", card_zip),
        ("SIMD20230105AAA_USA.xml.zip", make_zip(("card.xml", revised_xml))),
        (
            "SIMD20230105F1_USA.zip",
            make_zip(
                ("card.xml", _encode_with_xml_declaration(FULL_CARD_XML, "ISO-8859-1"))
            ),
        ),
        ("SIMD20230105AAA_CAN.zip", card_zip),
        ("SIMD20230105CC_USA.zip", card_zip),
        ("SIMD20230105AAA_USA.ZIP", card_zip),
        ("SIMD20230230AAA_USA.zip", card_zip),
        ("SIMD20230106BB_USA.zip", make_zip(("notes.txt", ""))),
        ("SIMD20230107BB_USA.zip", "no zip"),
        ("SIMD20230108BB_USA.zip", make_zip(("card.xml", FULL_CARD_XML[:-3]))),
        (
            "SIMD20230109BB_USA.zip",
            make_zip(("card.xml", card_xml(("1", [("A", "2")]), ("3A", [])))),
        ),
        (
            "SIMD20230110BB_USA.zip",
            _make_zip_with_bad_checksum("card.xml", FULL_CARD_XML + "\n\t"),
        ),
    )
    return make_archive_rows(
        bulk_zip,
        None,
        bulk_zip,
        _make_zip_with_bad_checksum("SIMD20230111BB_USA.zip", card_zip),
    )


def chart_documents():
    charts = [
        ("AAA20230101tch.xml", FULL_CHART_XML),
        ("feed/aaa20230101tch.xml", chart_xml(race_xml(MALFORMED_RUNNER_XML))),
        ("AAA20230101tch.xml", FULL_CHART_XML[:-1]),
        ("BB20230101tch.xml", chart_xml(race_xml(FULL_RUNNER_XML, breed="QH"))),
        (
            "F120230301tch.xml",
            '<?xml version="1.0" encoding="ISO-8859-1"?>' + FULL_CHART_XML,
        ),
        ("BB20230113tch.xml", None),
        *INVALID_CHARTS.items(),
    ]
    documents = [
        make_document(doc_id, *chart) for doc_id, chart in enumerate(charts, start=1)
    ]
    return documents + documents[:3]


def make_edge_case_season():
    """Build all input tables, with skewed horse, jockey and trainer keys and one heavily duplicated race."""
    rng = random.Random(7)
    entries = _make_edge_case_entries(rng)
    scoring_start = datetime(2023, 11, 5, tzinfo=UTC)
    entry_ids = [row["entry_id"] for row in entries] + [-1]
    return {
        "race_entries": entries,
        "morning_lines": _make_edge_case_morning_lines(rng, entries),
        "win_predictions": [
            {
                "entry_id": entry_id,
                "model_name": model,
                "pred_prob": rng.choice(
                    [rng.random()] * 6 + [0.25, 0.25, 0, 1, None, 1.5, -0.1]
                ),
                "scored_at": scoring_start + timedelta(hours=rng.randrange(48)),
            }
            for model in ("linear_v1", "tips")
            for entry_id in rng.sample(entry_ids, len(entry_ids) * 9 // 10)
        ],
        "ranker_logits": [
            {
                "entry_id": entry_id,
                "run_no": run_no,
                "logit": rng.choice(
                    [offset + rng.random()] * 8 + [offset, -offset, None]
                ),
            }
            for run_no, offset in enumerate([0.0, 900.0, -900.0, 3.0])
            for entry_id in entry_ids
        ],
        "saved_rankers": [_make_ranker(rng, 5, [4, 3]), _make_ranker(rng, 2, [])],
        "track_codes": TRACK_SHEET,
        "result_archives": result_archives(),
        "card_archives": card_archives(),
        "chart_documents": chart_documents(),
    }


def _make_edge_case_entries(rng):
    rows = []
    for day in (1, 2, 60, 150, 243, 244, 304, 305, 365, 366):
        for track, race_number in (
            ("AAA", 2),
            ("AAA", 10),
            ("BB", 1),
            ("CC", 9),
            ("BB", 3),
        ):
            race = {
                "track_code": track,
                "race_number": race_number,
                "breed": rng.choice(["TB"] * 5 + ["QH", "tb", None]),
                "race_type_text": rng.choice(
                    ["clm", "Local Trial", "x" * 5000 + "Stakes", None]
                ),
                "purse": 20000.0,
                "distance": rng.choice([550, 700, 701, 1540, 1760, None]),
                "dist_unit": rng.choice(["F", "F", "Y", "f", None]),
                "track_condition": (
                    rng.choice(["FT", "missing", "", None]) if day < 300 else "SY"
                ),
            }
            field_size = rng.choice([1, 2, 5, 7, 8, 9, 11, 19, 22])
            rows += [
                make_entry(0, day, **race, **_make_edge_case_runner(rng, i + 1))
                for i in range(field_size)
            ]
    rows_to_duplicate = [row for row in rows if row["race_date"] == date(2023, 5, 30)][
        :2
    ]
    rows += [dict(row) for row in rows_to_duplicate * (len(rows) // 5)]
    rng.shuffle(rows)
    for index, row in enumerate(rows):
        row["entry_id"] = 3 * index
        row["loaded_at"] += timedelta(rng.choice([0] * 40 + [200]))
    return rows


def _make_edge_case_runner(rng, position):
    return {
        "finish": rng.choice([position] * 12 + [1, 0, None]),
        "horse_name": rng.choice(
            ["Ace", "Ace", "ace", "", None] + [f"H{rng.randrange(40)}"] * 5
        ),
        "jockey_key": rng.choice(
            ["1", "1", "01", None] + [f"J{rng.randrange(20)}"] * 3
        ),
        "trainer_key": rng.choice(
            ["0417", "0417", "417", None] + [f"T{rng.randrange(20)}"] * 2
        ),
        "surface": rng.choice(["D", "D", "T", None]),
        "post_pos": rng.choice([rng.randrange(1, 12), None]),
        "weight": rng.uniform(113, 124),
        "sex": rng.choice(
            ["G", "g", "\N{GRINNING FACE}", "\N{FULLWIDTH LATIN CAPITAL LETTER F}"]
        ),
        "equip": rng.choice(["b", "b'\\", None]),
        "post_speed_rating": rng.choice([rng.randrange(40, 110)] * 3 + [None]),
        "post_win_payoff": rng.choice(
            [7.4, 12.0, None] if position == 1 else [0, 0, None, -1, 3.2]
        ),
    }


def _make_edge_case_morning_lines(rng, entries):
    eligible_entries = [row for row in entries if row["track_code"] != "CC"]
    starters = rng.sample(eligible_entries, len(eligible_entries) * 3 // 4) + [
        make_entry(0, 2, horse_name="Scratched", race_number=2),
        make_entry(0, 200, horse_name="Ace", track_code="ZZ"),
    ]
    return [
        {
            **starter,
            "line_id": line_id,
            "morning_line_odds_text": rng.choice(VALID_ODDS * 6 + MALFORMED_ODDS),
            "posted_at": RECEIVED_AT - timedelta(hours=line_id),
        }
        for line_id, starter in enumerate(starters)
    ]


def _make_ranker(rng, ranker_id, hidden_sizes):
    numeric_features = (
        "weight",
        "age",
        "horse_win_pct",
        "trainer_prior_starts",
        "field_size",
    )
    inputs = [
        {"feature": "track_condition", "category": "missing"},
        *(
            {"feature": name, "fill_value": 1.0, "center": 0.5, "spread": 40.0}
            for name in numeric_features
        ),
        {"feature": "equip", "category": "b'\\"},
    ]
    layer_sizes = [len(inputs), *hidden_sizes, 1]
    layers = [
        {
            "weights": [
                [rng.gauss(0, 1) for _ in range(input_dim)] for _ in range(output_dim)
            ],
            "biases": [rng.gauss(0, 1) for _ in range(output_dim)],
        }
        for input_dim, output_dim in zip(layer_sizes, layer_sizes[1:], strict=False)
    ]
    return {"ranker_id": ranker_id, "inputs": inputs, "layers": layers}

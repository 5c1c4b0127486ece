"""Generate small test tables with edge-case values and ties from a fixed seed.

All data is synthetic, and much of the text is deliberately malformed.
"""

import json
from random import Random

from cratebook.sources.schemas import LIST_CELLS, SHEET_CELLS
from tests.builders import (
    at,
    download,
    master,
    sheet_pull_rows,
    quoted_line,
    release,
    request,
    row,
)

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
HARD_SPACE = "\N{NO-BREAK SPACE}"
BLANKS = [None, "", " ", f"\t{WIDE_SPACE}", f"{HARD_SPACE}\n"]
TITLES = [
    *[
        "Low Tide",
        "low tide",
        "Low Tides",
        "Slow Tide",
        "Lo Tid",
        "Low Tide\n",
        " Low Tide ",
    ],
    *[
        '=T("Low Tide")',
        '=T("two\nlines")',
        '=T("")',
        "4:30",
        "It's",
        'Say "so", \\ twice',
    ],
    *[
        "国境の南国境",
        "国境の北国境",
        "ÉTÉ \N{CRESCENT MOON} X",
        "été x x",
        "a\rb",
        "a\r\nb",
        "",
        None,
    ],
]
ARTISTS = [
    "Ola",
    "Ola",
    "OLA",
    "Ola (2)",
    "Bo (2) (3)",
    f"Bo{HARD_SPACE}",
    "Ян",
    "",
    None,
]
YEARS = [
    "1999",
    "1999",
    "1987",
    "2004",
    " 1999",
    "+1999",
    "01999",
    "",
    None,
    "0",
    "-5",
    "10000",
]
BAD_YEARS = ["1999.0", "19x9", "99999999999", "١٩٩٩", "\x1f1999"]
SCORES = ["7", "9", "9.5", "10", "9.", ".5", "1e1", " 8 ", "11", "-1", '=T("9")']
NON_NUMERIC_SCORES = [
    *BLANKS,
    "",
    "",
    "nope",
    " cant find",
    "Nope",
    "nan",
    "7d",
    "1e999",
    "Infinity",
]
DATE_SERIALS = [
    *map(str, range(45000, 45006)),
    "45031",
    "45340",
    "45370",
    "59",
    "60",
    "61",
    "2958465",
]
REASONS = [
    *[
        "Prize",
        "Prize; Chart",
        "Prize|Chart",
        "Prize|A; B",
        " ; Prize ;;Prize",
        "Chart",
    ],
    *[
        "R&B",
        "R/B",
        "R B; R&B",
        f"R{WIDE_SPACE}B",
        "/x/ Top 100%",
        "Prix à l'écoute",
        "a=b:c*?",
    ],
    *[
        "Manual",
        "MANUAL , relation",
        "Manual,",
        " Manual",
        '=T("Manual")',
        "x" * 300,
        "..",
        "",
    ],
    None,
]
IMAGES = [
    *[
        f"https://img.example/{name}"
        for name in ("a/B_c.jpg", "b.png?x=1", "c.JPG", "d e.jpeg")
    ],
    *["https://img.example/f", "//img.png", "g.gif#h.jpg"],
]
ARTWORK = [
    *[f'=IMAGE("{url}")' for url in IMAGES],
    "=IMAGE('u.png') ",
    "=IMAGE(",
    ' =IMAGE("u")',
]
TAGS = [
    "Rock",
    "Jazz",
    "rock",
    "Folk, World",
    "É",
    "\N{CRESCENT MOON}",
    "ｚ",
    "*",
    " Dub",
]
RELEASED = [
    "1999",
    "1999-00-00",
    "1999-05-17T00",
    "1999-13-01",
    "2012-05",
    "1987-02-29",
    "0000",
]
SHEETS = [1, 1, 1, 1, 2, 2, 3, 4, 5, 6]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, skewed toward sheet 1 and work 1."""
    generator = _RandomTableGenerator(seed)
    rows = generator.sheet_rows()
    return {
        "sheet_rows": generator.sample(rows, len(rows)),
        "sheet_pulls": generator.delivered(generator.pulls(rows)),
        "catalog_records": generator.records(),
        "catalog_responses": generator.delivered(
            [generator.response(i) for i in range(80)]
        ),
        "add_requests": generator.delivered([generator.add(i) for i in range(90)]),
        "mark_requests": generator.delivered([generator.mark(i) for i in range(200)]),
        "artwork_map": generator.artwork_map(),
        "image_downloads": generator.delivered(
            [generator.download(i) for i in range(50)]
        ),
        "dump_files": [generator.dump(i) for i in range(30)],
        "list_lines": generator.list_lines(),
    }


class _RandomTableGenerator(Random):
    def delivered(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(with_duplicates, len(with_duplicates))

    def some(self, values: list, max_size: int = 3) -> list:
        return self.choices(values, k=self.randint(0, max_size))

    def work(self) -> int:
        return 1 if self.random() < 0.25 else self.randint(2, 16)

    def link(self) -> str:
        return self.choice([master, master, release])(self.work())

    def url(self) -> str | None:
        if self.random() < 0.7:
            return self.link()
        link, work_id = self.link(), self.work()
        return self.choice(
            [
                *[
                    f"{link}-Title?ref=/master/3",
                    f" {link}{WIDE_SPACE}",
                    f"{link}/",
                    f"{link}#x",
                ],
                *[
                    f"{release(2)}/master/view/{work_id}",
                    f"site.example/release/{work_id}",
                ],
                *[
                    master(f"0{work_id}"),
                    f"master/{work_id}",
                    f"http://master/{work_id}",
                    "ask Bo",
                ],
                *[
                    f"http://x.example/?u=/master/{work_id}",
                    f"{link}\n/master/",
                    *BLANKS,
                ],
            ]
        )

    def cells(self, valid: bool) -> dict:
        is_rated = self.random() < 0.5
        cells = {
            "score": self.choice(SCORES if is_rated else NON_NUMERIC_SCORES),
            "album_name": self.choice(TITLES),
            "cover_artists": self.choice(ARTISTS),
            "release_year": self.choice(YEARS),
            "listened_on": self.choice(DATE_SERIALS if is_rated else BLANKS),
            "reasons": self.choice(REASONS),
            "album_artwork": self.choice(ARTWORK + BLANKS[:2]),
            "catalog_url": self.url(),
            "main_artists": self.choice("|;").join(
                self.some(["5", " 6", "0", "+7", "5000000000"])
            ),
            "genres": self.choice([" | ", ";"]).join(self.some(TAGS)),
            "styles": self.choice([*BLANKS, "; ".join(self.some(TAGS))]),
        }
        if not valid:
            bad_fields = [
                *[{"release_year": year} for year in BAD_YEARS],
                *[
                    {"score": "7", "listened_on": day}
                    for day in ("", "2958466", "2019-02-19")
                ],
                *[
                    {"main_artists": ids}
                    for ids in ("1; x", "1,2", "9" * 20, "+", "\x011")
                ],
                {"score": "nope", "listened_on": "45000"},
            ]
            cells |= self.choice(bad_fields)
        return cells

    def sheet_rows(self) -> list[dict]:
        rows = []
        for row_id in range(-6, 900, 3):
            sheet_id = self.choice(SHEETS)
            rows.append(
                row(row_id, sheet_id, **self.cells(sheet_id < 4 or self.random() < 0.5))
            )
        # Duplicate-free sheets that the update can process; some have identical sets of links.
        for sheet_id, max_work_id in ((10, 12), (11, 12), (12, 12), (13, 16), (14, 5)):
            for work_id in range(1, max_work_id + 1):
                for link in (master(work_id), release(work_id)):
                    cells = self.cells(sheet_id != 13 or work_id % 3 > 0) | {
                        "catalog_url": link
                    }
                    rows.append(row(rows[-1]["row_id"] + 1, sheet_id, **cells))
        return [
            *rows,
            row(5000, 20, **dict.fromkeys(SHEET_CELLS)),
            row(5001, 21, release_year="?"),
        ]

    def pulls(self, rows: list[dict]) -> list[dict]:
        def randomize_length(cells: list) -> list | None:
            truncated = [*cells[: self.randint(0, 10)], " "]
            return self.choice(
                [cells, cells, truncated, [*cells, None, " "], [*cells, "", "x"], None]
            )

        pull_rows = sheet_pull_rows(5, at(days=3)) + sheet_pull_rows(
            99, at(days=1), ["7", "New"]
        )
        for sheet_id in (1, 2, 3, 5, 14):
            stored = [
                [r[column] for column in SHEET_CELLS]
                for r in rows
                if r["sheet_id"] == sheet_id
            ]
            for day in (1, 2):
                snapshot = stored[: len(stored) - sheet_id % 2 * day]
                pull_rows += sheet_pull_rows(
                    sheet_id, at(days=day), *map(randomize_length, snapshot)
                )
        return pull_rows

    def fields(self) -> dict:
        ids = [5, 5, 6, 7, 0, None, 5000000000, *range(20, 32)]
        credits = [
            {"id": self.choice(ids), "name": self.choice(ARTISTS)} for _ in range(4)
        ]
        fields = {
            "title": self.choice(TITLES),
            "year": self.choice([1999, 1999, 1999, 1987, 2005, 0, None]),
            "released": self.choice(RELEASED),
            "main_release": self.randint(1, 18),
            "master_id": self.choice([None, self.randint(1, 18)]),
            "artists": [credits[0], *self.some([*credits, None])],
            "images": self.some(
                [None, {"uri": None}, *[{"uri": url} for url in IMAGES]], 2
            ),
            "genres": self.some([*TAGS, "", None]),
            "styles": self.some([*TAGS[:4], None], 5),
        }
        if self.random() < 0.4:
            fields[self.choice(list(fields))] = None
        return fields

    def records(self) -> list[dict]:
        versions_by_url = {}
        timestamps = [
            at(days=-224),
            at(days=-224, microseconds=-1),
            at(days=-300),
            at(days=-2),
        ]
        rows = []
        for fetch_id in self.sample(range(1000), 110):
            url = self.url() or "junk"
            metadata = self.choice(
                versions_by_url.setdefault(url, [self.fields(), self.fields()])
            )
            metadata = metadata if self.random() < 0.95 else None
            fetch_fields = {
                "fetch_id": fetch_id,
                "url": url,
                "fetched_at": self.choice(timestamps),
            }
            rows.append(fetch_fields | {"metadata": metadata})
        return rows

    def response(self, response_id: int) -> dict:
        type_mismatches = [
            {"year": "1999"},
            {"year": 1999.0},
            {"year": 2**40},
            {"title": 5},
        ]
        type_mismatches += [
            {"main_release": "3"},
            {"main_release": 3.5},
            {"released": 1999},
        ]
        fields = self.fields() | self.choice([{}] * 10 + type_mismatches)
        text = json.dumps(
            fields, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        malformed = [
            text[:-1],
            f"{text} x",
            f"{text},{text}",
            f"[{text}]",
            "{}",
            "",
            None,
            "null",
        ]
        malformed += ['{"a": 1, "a": 2, "b": null, "c": 3}', "{'a': 1}", f"\n {text}\t"]
        return {
            "response_id": response_id,
            "url": self.url() or "junk",
            "fetched_at": self.choice(
                [at(days=-300), at(days=-2), at(days=1), at(days=8)]
            ),
            "http_status": self.choice([200] * 8 + [404, None]),
            "payload": self.choice(malformed) if self.random() < 0.35 else text,
        }

    def request(self, request_id: int, **columns) -> dict:
        event_offset = {
            "days": self.choice([0, 0, 1, 7, 8]),
            "minutes": self.choice([0, 30, 61, 85, 115]),
        }
        arrival_offset = {**event_offset, "hours": self.choice([0, 0, 0, 24, 24.001])}
        sheet_id = self.choice([*SHEETS, 14, 50, 51])
        return request(
            request_id,
            self.url(),
            at(**event_offset),
            sheet_id,
            received_at=at(**arrival_offset),
            **columns,
        )

    def add(self, request_id: int) -> dict:
        return self.request(
            request_id, reason=self.choice([*BLANKS, *REASONS, " Brand new "])
        )

    def mark(self, request_id: int) -> dict:
        dates = [None] * 5 + ["no-edit"] * 3 + ["2024-07-04", "2020-02-29"] * 2
        dates += ["No-Edit", "2023-02-29", "2024-7-4", "2024-07-04\n", "0000-01-01"]
        return self.request(
            request_id,
            album_name=self.choice(TITLES[:7]),
            cover_artists=self.choice(ARTISTS),
            release_year=self.choice([1999, 1999, 1, None]),
            score=self.choice(
                [0.0, 7.0, 7.5, 10.0] * 4 + [None, float("nan"), 10.5, -1.0]
            ),
            date_text=self.choice(dates),
        )

    def item_key(self) -> str:
        title = self.choice(["low_tide", "", "t430"])
        artist = self.choice(["ola", "bo", ""])
        return f"{title}_{artist}_1999{self.choice(['', f'_{self.work()}'])}"

    def artwork_map(self) -> list[dict]:
        object_keys = [None, "abc.jpg", *[f"{i}.png" for i in range(60)]]
        return [
            {
                "item_key": key,
                "object_key": self.choice(object_keys),
                "missing": self.random() < 0.3,
            }
            for key in sorted({"", *[self.item_key() for _ in range(150)]})
        ]

    def download(self, download_id: int) -> dict:
        key = self.choice([None, None, "", "nobody", self.item_key()])
        status = self.choice([200, 200, 299, 300, None])
        attempt = download(download_id, self.choice(IMAGES), key, status)
        return attempt | {"downloaded_at": at(days=self.randint(0, 2))}

    def entry(self) -> dict:
        return {
            "score": self.choice([None, 7, 9.5, 1e1]),
            "note": self.choice([None, "nope"]),
            "listened_on": self.choice([None, "2020-02-29"]),
            "album_name": self.choice(TITLES) or "",
            "cover_artists": "Ola",
            "release_year": 1999,
            "album_artwork_url": "",
            "catalog_url": self.url(),
            **{name: self.some(TAGS) for name in ("reasons", "genres", "styles")},
            "main_artists": self.some([5, 5000000000]),
            "unknown": {"ignored": [1]},
        }

    def dump(self, dump_id: int) -> dict:
        entries = [self.entry() for _ in range(self.choice([0, 12, 12, 12]))]
        bad_fields = [{"release_year": year} for year in ("1999", 1999.0, 2**31, None)]
        bad_fields += [
            {"score": "7"},
            {"listened_on": "2023-02-29"},
            {"album_name": 5},
            {"note": 1},
        ]
        bad_fields += [
            {"genres": None},
            {"genres": [1]},
            {"genres": [None]},
            {"main_artists": ["5"]},
        ]
        bad_entries = [
            None,
            5,
            {"score": 7},
            *[self.entry() | override for override in bad_fields],
        ]
        text = json.dumps(entries, indent=self.choice([None, 2]))
        malformed = [None, text[:-1], f"{text}]", json.dumps(self.entry())]
        malformed += [json.dumps([*entries, bad_entry]) for bad_entry in bad_entries]
        return {
            "dump_id": dump_id,
            "sheet_id": self.choice([*SHEETS, 77]),
            "exported_at": at(days=-self.randint(1, 2)),
            "json_text": malformed[dump_id] if dump_id < len(malformed) else text,
        }

    def list_lines(self) -> list[dict]:
        files = [
            "Prize.csv",
            "Prize.csv",
            "Chart.csv",
            "R_B.csv",
            "_x__Top_100%.csv",
            "Manual.csv",
        ]
        lines = []
        for _ in range(110):
            cells = self.cells(valid=True)
            line = quoted_line([cells[name] or "" for name in LIST_CELLS])
            malformed = [
                line[:-1],
                f'{line},""',
                f" {line}",
                f"{line}\r\r",
                f"{line}\n",
                *BLANKS,
            ]
            malformed += [line.replace('","', '"x","', 1), line.replace('"', "")]
            valid_lines = self.choices([line, f"{line}\r"], k=self.choice([1, 1, 1, 2]))
            file_name = self.choice(files)
            for text in (
                valid_lines if self.random() < 0.8 else [self.choice(malformed)]
            ):
                lines.append(
                    {
                        "line_id": len(lines) * 2,
                        "file_name": file_name,
                        "line_text": text,
                    }
                )
        return self.sample(lines, len(lines))

"""Generate a small dataset with frequent ties, duplicates, nulls, hot keys and malformed files.

All content, including the malformed JSON, is synthetic test data.
"""

import json
import random
from datetime import date

from tests.support import comment_file, make_raw_file, video_file

LAKE_DATES = [
    "2025-12-24",
    "2025-12-31",
    "2026-01-07",
    "2026-01-09",
    "2026-01-21",
    "2026-01-28",
    "2026-02-04",
    "2026-02-25",
    "2026-03-04",
]
RUN_DATES = ["2026-02-25", "2026-03-04", "2026-03-11"]
REGIONS = ["GL", "US", "DE", "JP"]

TEXTS = [
    "",
    " ",
    "null",
    "\\N",
    '""',
    " outer spaces ",
    'say "hi", then\\ go\\',
    "line\nbreak\r\nand\rreturn\r",
    "tab\there #Fun #fun ##x_1 #",
    "Ünï cödé 😀 #Ünï привет らゆ ée",
    "～ #wave",
    "😀 #wave",
    "Buy the SAME  thing at\tmy\r\nshop now ",
    "buy the same thing at my shop now",
]
TIMESTAMPS = [
    "2026-03-08T02:30:00Z",
    "2026-03-08T05:59:59.999Z",
    "2026-03-01T01:00:00+05:30",
    "2026-02-28T23:30:00.1234567891-08:00",
    "1969-12-31T23:59:59.5Z",
    "2026-02-30T10:00:00Z",
    "2026-03-01T24:00:00Z",
    "2026-03-01T10:00:00",
    "2026-03-01",
    "unknown",
]
NUMBERS = [
    "7",
    "07",
    " +7 ",
    "-3",
    "0",
    "12",
    "12x",
    "1.0",
    "1e3",
    "",
    "3000000000",
    "9" * 20,
]
DURATIONS = [
    "PT1H2M3S",
    "pt1h1s",
    "P30000DT0S",
    "P2W",
    "PT2M7.25S",
    "PT9999999999S",
    "P1M",
    "",
]
MALFORMED_BODIES = [
    "",
    " \r\n\t",
    "null",
    "12",
    '{"error": {"code": 403}}',
    '{"items": {"id": "v1"}}',
    '{"items": []}',
    '{"items": [{"id": "v1"}, {"id"',
    '{"items": [{"id": "v1"}]',
    '{"items": [{"id": "v1"}]} junk',
    '{"items": [{"id": "v1"}]}{"items": []}',
    '[{"items": [{"id": "v1"}]}]',
    "{'items': [{'id': 'v1'}]}",
]


def generate_edge_case_tables(seed, size=400):
    """Return rows keyed by table name. With size 0, only region and category files are populated."""
    generator = _DataGenerator(random.Random(seed))
    dim_size = size // 40
    return {
        "region_files": [generator.region_file(minute) for minute in (20, 0, 30, 10)],
        "category_files": [
            generator.category_file(region) for region in ("US", "DE", "ZZ")
        ],
        "video_files": generator.batch_files(
            video_file, generator.video_item, size // 8
        ),
        "comment_files": generator.batch_files(
            comment_file, generator.comment_item, size // 8
        ),
        "lake_regions": generator.rows(generator.region, dim_size // 3),
        "lake_videos": generator.rows(generator.video, size),
        "lake_comments": [
            generator.comment(generator.maybe(f"c{n}")) for n in range(2 * size)
        ],
        "dw_regions": generator.rows(generator.region, dim_size // 3),
        "dw_categories": [generator.category(key) for key in range(dim_size)],
        "dw_videos": generator.rows(generator.video, 2 * dim_size),
        "dw_video_stats": generator.rows(generator.video, size // 2),
        "dw_comments": generator.rows(
            lambda: generator.comment(generator.key("c", size)), size // 4
        ),
    }


class _DataGenerator:
    def __init__(self, rng):
        self.chance = rng

    def maybe(self, value):
        return None if self.chance.random() < 0.1 else value

    def pick(self, choices):
        return self.maybe(self.chance.choice(choices))

    def key(self, prefix, cardinality):
        """Return a nullable ID skewed toward the first value. Some IDs differ only in case."""
        index = 0 if self.chance.random() < 0.3 else self.chance.randrange(cardinality)
        return self.maybe(
            f"{prefix.upper() if self.chance.random() < 0.05 else prefix}{index}"
        )

    def rows(self, make_row, count):
        rows = [make_row() for _ in range(count)]
        return rows + rows[::7]

    def sparse(self, **fields):
        """Return a JSON object with some fields randomly omitted."""
        return {
            name: value for name, value in fields.items() if self.chance.random() > 0.05
        }

    def region(self):
        return {"region_code": self.pick(REGIONS), "region_name": self.pick(TEXTS)}

    def category(self, key):
        return {
            "category_key": key,
            "category_id": self.pick([7, 12]),
            "category_title": self.pick(TEXTS),
            "region_code": self.chance.choice(REGIONS[1:]),
        }

    def stamps(self):
        return {
            "published_date_utc": self.pick(
                [date(2026, 1, 7), date(2026, 1, 8), date(2026, 3, 8)]
            ),
            "published_time_utc": self.pick(
                ["00:00:00", "00:30:00", "01:00:00", "01:30:01", "02:30:00", "23:45:00"]
            ),
            "ingestion_date_utc": self.chance.choice(LAKE_DATES),
        }

    def video(self):
        return self.stamps() | {
            "video_id": self.key("v", 40),
            "category_id": self.pick(NUMBERS),
            "category_key": self.pick(range(14)),
            "channel_id": self.key("ch", 8),
            "video_title": self.pick(TEXTS),
            "channel_name": self.pick(TEXTS),
            "live_broadcast_content": self.pick(["none", "live"]),
            "default_audio_language": self.pick(["en", "EN-gb", "", "-x"]),
            "content_made_for_kids": self.pick([True, False]),
            "paid_product_placement": self.pick([True, False]),
            "view_count": self.pick([-1, 0, 5, 5, 900, 901, 4_000_000_000]),
            "like_count": self.pick([0, 3]),
            "comment_count": self.pick([0, 8]),
            "content_duration_seconds": self.chance.choice([0, 60, 61, 1200, 2**33]),
            "region_code": self.chance.choice(REGIONS),
        }

    def comment(self, comment_id):
        duplicate_text = f"a text that is pasted, number {self.chance.randrange(300)}"
        return self.stamps() | {
            "comment_id": comment_id,
            "author_display_name": self.pick([self.key("a", 150)] * 12 + [""]),
            "content_channel_id": self.key("ch", 25),
            "author_comment_original": self.pick(
                [*TEXTS, duplicate_text, duplicate_text, duplicate_text]
            ),
            "like_count": self.pick([0, 3, 2**31 - 1, -(2**31)]),
            "total_replies_count": self.pick([0, 1]),
            "video_id": self.key("v", 50),
        }

    def region_file(self, minute):
        codes = [self.pick([*REGIONS[1:], "FR", "us"]) for _ in range(4)]
        items = [
            {"id": code, "snippet": {"gl": code, "name": self.pick(TEXTS)}}
            for code in codes
        ]
        return make_raw_file(
            "util/regions.json", "null" if minute == 10 else items, minute
        )

    def category_file(self, region):
        items = [
            self.sparse(id=self.pick(NUMBERS), snippet={"title": self.pick(TEXTS)})
            for _ in range(12)
        ]
        return make_raw_file(
            f"util/categories/{region}.json", "{" if region == "ZZ" else items
        )

    def batch_files(self, make_file, make_item, count):
        def make_body(index):
            if index < len(MALFORMED_BODIES):
                return MALFORMED_BODIES[index]
            items = [make_item() for _ in range(self.chance.randrange(1, 9))]
            return json.dumps(
                {"etag": "x", "items": items}, indent=1, ensure_ascii=index < 30
            )

        return [
            make_file(
                make_body(index),
                self.chance.choice(RUN_DATES),
                self.chance.choice(REGIONS),
                number=count - index,
                minute=self.chance.choice([0, 0, 29.99, 60, 60.01, 90, 1500]),
            )
            for index in range(count)
        ]

    def video_item(self):
        nested_object = {
            "a.b": 1,
            "a": {"b": 2, "c": {"d": {"e": {"f": [], "g": None}}}, "h": {}},
        }
        return self.sparse(
            id=self.key("v", 40),
            snippet=self.maybe(
                self.sparse(
                    categoryId=self.pick(NUMBERS),
                    publishedAt=self.pick(TIMESTAMPS),
                    channelId=self.key("ch", 8),
                    title=self.pick(TEXTS),
                    Title="another case",
                    channelTitle=self.pick(TEXTS),
                    defaultLanguage="en",
                )
            ),
            contentDetails=self.sparse(
                duration=self.pick(DURATIONS),
                definition="hd",
                regionRestriction={
                    "blocked": self.pick([[], ["US", "US", None], ["FR", "DE"]])
                },
                contentRating=self.pick([{}, {"z": "12", "a": "16"}, {"z": None}]),
            ),
            status={"madeForKids": self.pick([True, False])},
            statistics=self.sparse(
                viewCount=self.pick(NUMBERS),
                likeCount="3",
                commentCount=self.pick(NUMBERS),
            ),
            extra=self.pick([nested_object, "text", '{"looks": "like an object"}', {}]),
        )

    def comment_item(self):
        snippet = self.sparse(
            authorDisplayName=self.pick(["@ann", "@@ann", "a@b", "@", ""]),
            channelId=self.key("ch", 8),
            textOriginal=self.pick(TEXTS),
            publishedAt=self.pick(TIMESTAMPS),
            likeCount=self.pick([0, 3, 3, 2**31 - 1]),
        )
        comment = self.sparse(
            id=self.key(self.chance.choice("cn"), 30), snippet=snippet
        )
        return self.sparse(
            snippet=self.sparse(
                topLevelComment=comment,
                totalReplyCount=self.pick([0, 2]),
                videoId=self.key("v", 40),
            )
        )

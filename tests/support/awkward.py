"""Generate a small dataset with a high proportion of edge cases.

Covers duplicate keys, null counters, numeric type limits, and boundary timestamps. All data is
synthetic, including the malformed responses and pages.
"""

import json
import math
from datetime import UTC, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from feedtide import schemas
from tests.support import rows

SCHEMAS = {
    "listing_captures": schemas.LISTING_CAPTURE_SCHEMA,
    "page_captures": schemas.PAGE_CAPTURE_SCHEMA,
    "watchlists": schemas.WATCHLIST_SCHEMA,
    "site_lists": schemas.SITE_LIST_SCHEMA,
    "post_observations": schemas.OBSERVATION_SCHEMA,
    "scraped_titles": schemas.TITLE_SCHEMA,
    "post_snapshots": schemas.FACT_SCHEMA,
    "subreddit_metrics": schemas.METRIC_SCHEMA,
}

COMMUNITIES = ["a", "A", "a ", "", "ｚ", "\U0001f300", None]
SITES = ["s", "S", "wire", "ｚ", "\U0001f300"]
WORDS = "ash birch cedar elm fir gum hazel ivy larch maple oak pine 42 élan сосна 松".split()

# Dates near the horizon, the recomputed hour, a DST transition, the restarts and the run date.
FACT_DAYS = ["03-01", "03-03", "03-04", "03-07", "03-08", "03-10"]
RAW_DAYS = ["03-03", "03-04", "03-10", "03-20", "03-25", "03-31", "04-01"]
CAPTURE_DAYS = ["03-10", "03-28", "03-29"]

MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "[1]",
    "1,2",
    "<html>busy</html>",
    '{"error": 429}',
    '{"data": 5}',
    '{"data": {"children": null}}',
    '{"data": {"children": {}}}',
    '{"data": {"children": []}} extra',
    '[{"data": {"children": []}}]',
    "{'data': {'children': []}}",
    '{"data": {"children": [{"data": {"name": "cut"}}]}',
    '{"data": {"children": [7, null, {"data": []}, {"data": {"name": "p1", "ups": 3}}]}}',
]


def write_dataset(dataset_dir: Path, **table_rows: list[dict]) -> str:
    """Write every table in the dataset as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            rows.make_arrow_table(schema, table_rows.get(name, [])),
            dataset_dir / f"{name}.parquet",
        )
    return str(dataset_dir)


def tables(seed: int) -> dict[str, list[dict]]:
    generator = _DatasetGenerator(seed)
    return {name: getattr(generator, name)() for name in SCHEMAS}


class _DatasetGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.headlines = self._headlines()

    def _headlines(self) -> list[str]:
        """Generate near-duplicate title clusters by successive word edits, plus a few labels."""
        titles = ["", "Sport", "Top  story »", "oak oak oak oak", "!?"]
        for num_words in (4, 5, 5, 6, 8, 8, 10, 23, 38):
            vocabulary = WORDS + [f"w{i}" for i in range(2 * num_words)]
            words = self.sample(vocabulary, num_words)
            for _ in range(6):
                titles.append(self.choice([" ", " ", "\xa0", ", "]).join(words))
                words[self.randrange(num_words)] = self.choice(vocabulary)
                words += self.sample(vocabulary, self.randrange(2))
            titles.append(titles[-1].upper())
        return titles

    def _moment(self, days: list[str], hours=(0, 1, 2, 3, 11, 12, 22, 23)) -> str:
        minute_second = self.choice(["00:00", "08:30", "30:00", "30:01", "59:59"])
        return f"{self.choice(days)} {self.choice(hours):02d}:{minute_second}"

    def _count(self) -> int | None:
        edge_cases = [None, None, 0, -3, 100, 1000, 10_000, 2**31 - 1, -(2**31)]
        return self.choice(edge_cases) if self.random() < 0.15 else self.randrange(150)

    def _ratio(self) -> float | None:
        return self.choice(
            [0.8, 0.8, 0.1 + 0.2, 1.0, 0.0, -0.0, 1.5, 5e-324, math.nan, None]
        )

    def _community_of(self, post_index: int) -> str | None:
        reassign = post_index % 3 == 0 and self.random() < 0.4
        return (
            self.choice(COMMUNITIES)
            if reassign
            else COMMUNITIES[post_index % len(COMMUNITIES)]
        )

    def _with_repeats(self, records: list[dict]) -> list[dict]:
        with_duplicates = records + self.choices(records, k=len(records) // 5)
        return self.sample(with_duplicates, len(with_duplicates))

    def watchlists(self) -> list[dict]:
        subreddit_lists = ["a,A,a", "\U0001f300,ｚ,never", "a ,A"]
        return [
            {"list_id": list_id, "subreddits": names}
            for list_id, names in enumerate(subreddit_lists)
        ]

    def site_lists(self) -> list[dict]:
        entries = [
            {"rules": [["p", 0]]},
            {"name": "wire", "link": "https://wire.example", "rules": []},
            None,
            {"rules": [["a", {"rel": "story", "data-n": "0"}], ["h2", 0]], "name": "s"},
            {"name": "wire", "rules": [["div", {"class": "lede wide"}]]},
        ]
        return [
            {"list_id": 9, "sites_json": json.dumps(entries, indent=1)},
            rows.site_list(
                2, s=[[0, {"class": "lede"}], ["h2", 0]], S=[["h2", {}], ["script", 0]]
            ),
            {"list_id": 3, "sites_json": '{"name": "s", "rules": [["p", 0]]}'},
            {"list_id": 4, "sites_json": '[{"name": "s", "rules": [["p", 0]]}'},
            {"list_id": 5, "sites_json": '[{"name": "s", "rules": [["p", 0]]}] x'},
        ]

    def listing_captures(self) -> list[dict]:
        bodies = [
            self._listing_body(num_posts)
            for num_posts in [0, 100, 120, 101, *self.choices(range(12), k=90)]
        ]
        capture_ids = self.sample(range(1000), len(bodies) + len(MALFORMED_BODIES))
        captures = [
            rows.make_listing_capture(
                capture_id,
                response_body,
                self._moment(CAPTURE_DAYS, (0, 2, 23))
                + self.choice(["", ".000001", ".999999"]),
                self.choice(["a", "A", "A", "a ", "unwatched"]),
                http_status=self.choice([200, 200, 200, 500, None]),
            )
            for capture_id, response_body in zip(capture_ids, bodies + MALFORMED_BODIES)
        ]
        return captures + [
            capture | {"capture_id": -1 - i} for i, capture in enumerate(captures[3:9])
        ]

    def _listing_body(self, num_posts: int) -> str:
        invalid_values = [None, "many", [1], {"ups": 1}, True, 1e300, 2**40]
        start_index = self.randrange(1000) * 1000 if num_posts >= 100 else 0
        posts = []
        for post_index in self.choices(
            range(start_index, start_index + num_posts + 5), k=num_posts
        ):
            post = rows.make_post(
                f"p{post_index}" if self.random() < 0.95 else None,
                subreddit=self._community_of(post_index),
                title=self.headlines[post_index % 20 + self.randrange(2)],
                ups=self._count(),
                upvote_ratio=self.choice([0.8, 0.6, 1, 0, 1e-12]),
                created_utc=self.choice([1710037800.9, 1711584000, -0.5]),
                num_comments=self._count(),
                downs=0,
            )
            if self.random() < 0.2:
                post[self.choice(["ups", "created_utc", "upvote_ratio"])] = self.choice(
                    invalid_values
                )
            posts.append(post)
        return rows.body(*posts)

    def page_captures(self) -> list[dict]:
        pages = [None, b"", *[self._page() for _ in range(70)]]
        return [
            rows.make_page_capture(
                capture_id,
                html,
                self._moment(CAPTURE_DAYS) + ".5",
                self.choice(SITES),
                http_status=self.choice([200, 200, 200, 404, None]),
            )
            for capture_id, html in enumerate(pages)
        ]

    def _page(self) -> bytes:
        templates = [
            "<h2>{}</h2>",
            '<H2 CLASS="big lede"> {}\n</H2>',
            '<div class="lede wide"><b>{}</b> &amp;<br>more<!-- <h2>no</h2> --></div>',
            "<a rel=story data-n='0'>&nbsp;{}\n\nend</a></i>",
            '<section><p class="lede">{}<p class="lede">inner</section>',
            '<h2/><p class="ledes">{}</p><script>"<h2>no</h2>"</script>',
            '<li class="new card">{}</li>',
            '<span class="card">{}</span>',
        ]
        templates = templates[-2:] if self.random() < 0.3 else templates
        html = "".join(
            self.choice(templates).format(self.choice(self.headlines)) for _ in range(6)
        )
        meta_tag, encoding = self.choice(
            [
                ("", "utf-8"),
                ("", "utf-8-sig"),
                ("", "cp1252"),
                ('<meta charset="cp1251">', "cp1251"),
            ]
        )
        return (meta_tag + html).encode(encoding, "xmlcharrefreplace")

    def post_observations(self) -> list[dict]:
        records = []
        for post_index in self.choices(range(24), k=1500):
            observed_at = self._moment(RAW_DAYS[post_index % 4 :])
            created_at = rows.parse_timestamp(observed_at).replace(
                tzinfo=UTC
            ) - timedelta(hours=self.choice([-1, 0, 3, 5]))
            records.append(
                rows.make_observation(
                    observed_at,
                    {0: None, 1: "", 2: "P3"}.get(post_index, f"p{post_index}"),
                    self._count(),
                    self._community_of(post_index),
                    downs=self._count(),
                    created_utc=self.choice(
                        [created_at.timestamp(), created_at.timestamp() + 0.5, None]
                    ),
                    upvote_ratio=self._ratio(),
                    num_comments=self._count(),
                    total_awards_received=self.choice([None, 0, 1]),
                    post_rank=self.randint(1, 2),
                    created_at=self.choice([None, f"{created_at:%Y-%m-%d %H:%M:%S}"]),
                )
            )
        nullable_columns = sorted(
            set(records[0]) - {"apicall_date", "apicall_time", "post_rank"}
        )
        near_duplicates = [
            row | {self.choice(nullable_columns): None}
            for row in self.sample(records, 200)
        ]
        null_name_only_poll = [rows.make_observation("03-20 17:00", None)]
        return self._with_repeats(records + near_duplicates + null_name_only_poll)

    def post_snapshots(self) -> list[dict]:
        created_at_values = [
            "2024-03-03 01:30:00",
            "2024-03-10 02:08:30",
            "2024-02-30 00:00:00",
            "2024-03-03",
            None,
        ]
        records = [
            rows.make_fact(
                self._moment(FACT_DAYS),
                f"p{post_index}",
                self.choice([7, self._count()]),
                self._community_of(post_index),
                downvote_count=self.choice([1, 1, None]),
                upvote_ratio=self._ratio(),
                comment_count=self.choice([2, self._count()]),
                award_count=None if post_index % 2 else 0,
                post_created_at=self.choice(created_at_values),
            )
            for post_index in self.choices(range(60), k=3500)
        ]
        return list(
            {
                tuple(row[name] for name in schemas.FACT_KEY): row for row in records
            }.values()
        )

    def subreddit_metrics(self) -> list[dict]:
        hours = [
            "03-08 00:00",
            *[self._moment(FACT_DAYS + RAW_DAYS) for _ in range(25)],
        ]
        records = [
            rows.make_metric(hour, self._count(), self.choice(COMMUNITIES))
            for hour in hours * 2
        ]
        return self._with_repeats(records)

    def scraped_titles(self) -> list[dict]:
        records = []
        for site in SITES:
            headline_indices = self.sample(range(len(self.headlines)), 6)
            for scraped_at in sorted(
                {self._moment(FACT_DAYS + CAPTURE_DAYS) for _ in range(50)}
            ):
                headline_indices = [
                    (index + self.choice([0, 0, 0, 1, 1, -1])) % len(self.headlines)
                    for index in headline_indices
                ]
                titles = [
                    "Sport",
                    *[self.headlines[index] for index in headline_indices],
                ]
                records += rows.make_scraped_titles(
                    scraped_at, *([""] if self.random() < 0.1 else titles), site=site
                )
        return self._with_repeats(records)

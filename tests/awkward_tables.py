"""Small input tables with edge-case values in nearly every field that allows them.

All names, addresses, phone numbers and malformed JSON cells here are synthetic test data.
"""

import json
import math
import random
from datetime import timedelta

from shutterwatch.operators.snapshots import JSON_COLUMNS
from tests.support import city, utc, encode_wkb_point, write_tables

NAN, INF = math.nan, math.inf
NUMBERS = [
    None,
    NAN,
    INF,
    -INF,
    -0.5,
    0.0,
    0.1,
    0.15,
    0.2,
    0.3,
    0.5,
    0.5,
    0.7,
    0.95,
    1.0,
    1.5,
]
NAMES = [
    None,
    "",
    " ",
    "Corner Cafe",
    "corner  CAFE ",
    "Corner Café",
    "İnci 🍜",
    "tide",
    "diet",
    'a,"b"\nc',
    "x" * 300,
]
CATEGORIES = [
    None,
    "",
    "restaurant",
    "restaurant",
    "Restaurant ",
    "bank",
    "苔 屋",
    "𠮷",
    "ｚ",
]
WEBSITES = [
    None,
    "",
    "　",
    "chain.example",
    "https://chain.example",
    "HTTP://WWW.Chain.example/a",
    "http://",
    "?q",
    " /",
]
PHONES = [None, "", "n/a", "+1 555-0100", "15550100", "٥٥٥ ٠١٠٠", "５５５"]
TIMES = [
    None,
    "",
    "junk",
    "2025-02-30",
    "2020-05-05",
    "2026-01-31T23:59:59.5Z",
    "2026-02-01T01:00:00+02:00",
    "2027-01-01T10:00:00",
]
DATASETS = [None, "", "PoiRef", "PoiRef", "poiref", "feed a", "feed.b"]
POI_IDS = ["", *(f"poi{i}" for i in range(60))]
CITIES = [
    city("sf", -122.52, -122.35, 37.70, 37.82),
    city("nyc", -123.0, -122.4, 37.0, 38.5),
    city("007", -0.5, 0.5, -0.5, 0.5),
    city("a/b=c: %é", 179.0, 181.0, -90.0, 90.0),
    city("", -180.0, -179.0, 60.0, 86.0),
    city("inverted", 0.4, -0.4, -1.0, 1.0),
    city("unknown edge", -1.0, NAN, -1.0, 1.0),
    city("deserted", 50.0, 51.0, 50.0, 51.0),
]
COORDINATES = [
    (37.75, -122.45),
    (37.75, -122.45),
    (0.0, 0.0),
    (70.0, 179.9995),
    (70.0, -179.9995),
    (84.9995, -179.5),
    (89.9, 5.0),
]
RELEASES = ["2025-01", "2025-07", "2025-12", "2026-01"]
EDGE_CASE_CELLS = [
    None,
    "",
    " ",
    "null",
    "7",
    "true",
    '"text"',
    "[]",
    "{}",
    '{"a":1} x',
    "[1,",
    "{'a':1}",
    "1,2",
    '1]"',
]


def write_edge_case_tables(folder):
    generator = _RandomRowGenerator(random.Random(7))
    ids = ["", " ", "A", "a", 'q"\\', "𠮷", "ｚ", *(f"id{i}" for i in range(330))]
    places = [generator.place(place_id, RELEASES[-1]) for place_id in ids[:300]]
    places_by_id = {row["id"]: row for row in places}
    history = [
        generator.pick(
            [generator.place(place_id, release), places_by_id.get(place_id, {})]
        )
        | {"id": place_id, "release": release}
        for release in RELEASES
        for place_id in generator.random.sample(ids, 150)
    ]
    searches = [generator.search(i, generator.pick(places)) for i in range(400)]
    probes = [generator.probe(i) for i in range(120)]
    return write_tables(
        folder,
        places=places,
        place_history=history,
        city_boxes=CITIES,
        poi_details=[generator.entry(poi_id) for poi_id in POI_IDS[:50]],
        poi_searches=searches + searches[:20],
        place_labels=[generator.label(i, generator.pick(ids)) for i in range(900)],
        url_status=[
            {"place_id": place_id, "alive": generator.pick([True, False])}
            for place_id in ids[::2]
        ],
        url_probes=probes + probes[:20],
        snapshot_pairs=[generator.pair(i) for i in range(150)],
        radius_requests=[generator.request(i) for i in range(120)],
        provider_responses=[generator.response(i) for i in range(600)] * 2,
    )


class _RandomRowGenerator:
    def __init__(self, source):
        self.random = source
        self.pick = source.choice

    def maybe(self, value):
        return None if self.random.random() < 0.12 else value

    def several(self, factory):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.pick([0, 1, 1, 2, 4]))]
        )

    def point(self):
        lat, lon = self.pick(COORDINATES)
        jitter = self.pick([0, 0.001, 0.01])
        return tuple(
            round(value + self.random.uniform(-jitter, jitter), 4)
            for value in (lat, lon)
        )

    def attributes(self):
        def make_address():
            text_fields = {
                field: self.pick(CATEGORIES)
                for field in ("locality", "region", "country")
            }
            return text_fields | {
                "freeform": self.pick(NAMES),
                "postcode": self.pick([None, "", "94110-1", " E1 6an"]),
            }

        def make_source():
            record_id = self.maybe(self.pick(POI_IDS))
            return {
                "dataset": self.pick(DATASETS),
                "record_id": record_id,
                "update_time": self.pick(TIMES),
            }

        alternates = self.several(lambda: self.pick(CATEGORIES))
        return {
            "names": self.maybe({"primary": self.pick(NAMES)}),
            "categories": self.maybe(
                {"primary": self.pick(CATEGORIES), "alternate": alternates}
            ),
            "brand": self.maybe({"names": self.maybe({"primary": self.pick(NAMES)})}),
            **{
                field: self.several(lambda: self.pick(WEBSITES))
                for field in ("websites", "socials", "emails")
            },
            "phones": self.several(lambda: self.pick(PHONES)),
            "addresses": self.several(make_address),
            "sources": self.several(make_source),
        }

    def place(self, place_id, release):
        lat, lon = self.point()
        half_width = self.pick([0.0] * 12 + [0.002, -0.3, 1.5, 30.0, INF])
        bbox = {
            "xmin": lon - half_width,
            "xmax": lon + half_width,
            "ymin": lat - half_width,
            "ymax": lat + half_width,
        }
        bbox |= self.pick([{}] * 12 + [{"xmax": NAN}, {"ymin": NAN}, {"xmin": None}])
        invalid_geometries = [
            None,
            b"",
            encode_wkb_point(lon, lat)[:13],
            encode_wkb_point(NAN, lat),
            encode_wkb_point(lon, INF),
            b"\x01\x02" + encode_wkb_point(lon, lat)[2:],
        ]
        return self.attributes() | {
            "id": place_id,
            "release": release,
            "confidence": self.pick(NUMBERS),
            "operating_status": self.pick([None, "", "open", "Open "]),
            "bbox": self.maybe(bbox),
            "geometry": self.pick(
                [encode_wkb_point(lon, lat), encode_wkb_point(lon, lat, ">")] * 15
                + invalid_geometries
            ),
            "point": (lat, lon),
        }

    def contact(self):
        return {
            "name": self.pick(NAMES),
            "tel": self.pick(PHONES),
            "website": self.pick(WEBSITES),
        }

    def entry(self, poi_id):
        lat, lon = self.pick([self.point()] * 8 + [(None, 0.0), (NAN, 0.0), (0.0, INF)])
        flags = self.several(lambda: self.pick(["closed", "Closed", "duplicate"]))
        closure_fields = {
            "date_closed": self.pick([None, None, "", "2024-01-01"]),
            "unresolved_flags": flags,
        }
        return (
            self.contact() | closure_fields | {"poi_id": poi_id, "lat": lat, "lon": lon}
        )

    def search(self, search_id, query_place):
        name = (query_place["names"] or {}).get("primary") or ""

        def make_candidate():
            ids = {
                field: self.pick([None, "", self.pick(POI_IDS)])
                for field in ("poi_id", "legacy_id", "id")
            }
            distance = self.pick([None, NAN, INF, -5.0, 0.0, 10.0, 10.0, 100.0, 100.5])
            return (
                self.contact()
                | ids
                | {"distance": distance}
                | self.pick([{}, {"name": name}])
            )

        lat, lon = query_place["point"]
        return {
            "search_id": search_id,
            "lat": lat,
            "lon": lon,
            "name": name,
            "candidates": self.several(make_candidate),
        }

    def label(self, label_id, place_id):
        return {
            "label_id": label_id,
            "place_id": place_id,
            "city": self.pick(["sf", "nyc", "007", "", "NYC", "boxless"]),
            "label": self.pick(
                [None, "open", "open", "closed", "Closed", "suspected_closed"]
            ),
            "match_status": self.pick(
                [
                    None,
                    "direct_match",
                    "search_match",
                    "search_match",
                    "search_not_found",
                ]
            ),
            "match_score": self.pick(NUMBERS),
        }

    def probe(self, probe_id):
        return {
            "probe_id": probe_id,
            "url": self.pick(["", "https://"]) + self.pick(WEBSITES[1:]),
            "probed_at": self.maybe(
                utc(2026, 1, 20) + timedelta(minutes=30 * self.random.randrange(6))
            ),
            "http_status": self.pick([None, 200, 399, 400, 503]),
        }

    def cells(self):
        values = self.attributes()
        names_by_language = {
            "fr": self.pick(NAMES),
            "en": self.pick([None, "", 3, "Inn"]),
            "de": "Haus",
        }
        values |= self.pick(
            [
                {},
                {"names": {"primary": names_by_language}},
                {"brand": {"names": {"primary": names_by_language}}},
            ]
        )
        values |= self.pick(
            [{}, {"phones": [7, {"value": self.pick([None, 7, "555"])}, "556"]}]
        )
        values |= self.pick(
            [
                {},
                {},
                {
                    "addresses": [
                        {"postcode": 8059, "country": True, "region": ["A", 1]}
                    ]
                },
            ]
        )
        json_values = {
            name: json.dumps(values[name], ensure_ascii=self.pick([True, False]))
            for name in JSON_COLUMNS
        }
        return {
            name: self.pick([text, text, f" {text}\n", self.pick(EDGE_CASE_CELLS)])
            for name, text in json_values.items()
        }

    def pair(self, pair_id):
        return {
            "pair_id": pair_id,
            "id": self.pick([None, "a", "b"]),
            "label": self.pick([None, -1, 0, 0, 1]),
            "confidence": self.pick(NUMBERS),
            "base_confidence": self.pick(
                [None, "", "high", "nan", "Infinity", "0,8", " 0.5 ", "7.5e-1"]
            ),
            **self.cells(),
            **{f"base_{name}": text for name, text in self.cells().items()},
        }

    def request(self, request_id):
        lat, lon = self.pick(
            [self.point()] * 9 + [(None, 0.0), (NAN, 0.0), (0.0, 181.0)]
        )
        radius_m = self.pick(
            [None, None, NAN, INF, -1.0, 0.0, 50.0, 300.0, 5000.0, 3e7]
        )
        max_rows = self.pick([None, -1, 0, 1, 3, 20, 40])
        return {
            "request_id": request_id,
            "lat": lat,
            "lon": lon,
            "radius_m": radius_m,
            "max_rows": max_rows,
        }

    def response(self, response_id):
        def make_poi():
            ids = {
                field: self.pick([None, "", 7, self.pick(POI_IDS)])
                for field in ("place_ref", "ref", "id")
            }
            return (
                self.contact()
                | ids
                | {
                    "date_closed": self.pick([None, "", 2024, "2024-01-01"]),
                    "distance": 3,
                }
            )

        payload = json.dumps(
            make_poi()
            | {
                "results": self.pick(
                    [self.several(make_poi), [1, [], make_poi()], "none"]
                )
            }
        )
        bodies = [payload] * 6 + [
            None,
            payload[:-1],
            payload * 2,
            f"\xa0{payload}",
            "[]",
            '{"id": "a", "id": "b"}',
        ]
        quota_headers = [
            None,
            "",
            "0",
            "99",
            "100",
            "5000",
            " 7",
            "7\n",
            "-1",
            "many",
            "٥",
            "9" * 19,
        ]
        return {
            "response_id": response_id,
            "run_id": self.pick([1, 1, 1, 2, 3]),
            "responded_at": self.maybe(
                utc(2026, 1, 20) + timedelta(minutes=30 * self.random.randrange(6))
            ),
            "poi_id": self.pick([None, self.pick(POI_IDS)]),
            "lat": self.pick([None, NAN, 0.0, -0.0, 1.5, 1.5]),
            "lon": 2.5,
            "name": self.pick(NAMES),
            "http_status": self.pick([None, 200, 200, 200, 404, 403, 503, *[429] * 5]),
            "failure": self.pick([None, "timeout", "dns"]),
            "quota_limit": self.pick(quota_headers),
            "quota_remaining": self.pick(quota_headers),
            "body": self.pick(bodies),
        }

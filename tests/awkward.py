"""A small synthetic dataset of mostly edge cases, skewed so that a third of the rows share one key.

The malformed documents and strings are intentional.
"""

import random
from datetime import timedelta

from tests.builders import ABSENT, at, job, posting, profile

LARGEST, SMALLEST = 2**63 - 1, -(2**63)

# Includes values that resemble join keys and values that collide when concatenated.
LOCATIONS = [
    "paris",
    "new_york",
    "são_tomé",
    "a",
    "b",
    "ab",
    "1:a",
    "*job",
    "*user",
    "*waived",
    "",
    "Remote",
    "New York",
]
DOMAINS = ["software", "qa", "cafe", "sales", "law", "art", "retired", "*job", ""]
LEVELS = ["team_lead", "director", ""]
TITLES = [
    "Developer",
    "developer",
    "Tester",
    "Ärztin",
    "\U0001f600 Host",
    "\uffff",
    "",
    None,
    'a "b",\r\nc\\',
]
MALFORMED_DOCUMENTS = [
    None,
    "",
    "null",
    '"completed"',
    '[{"state": "completed"}]',
    "{}",
    '{"state": "completed"}',
    '{"state": "completed", "preferences": "none"}',
    '{"state": "completed", "preferences": [{"status": "student_position"}]}',
    '{"State": "completed", "joined": {"state": "completed"}}',
    "{'state': 'completed'}",
    '{"state": "completed",}',
    '{"state": "completed", "score": NaN}',
    profile()[:-1],
    profile() + " and more",
    profile() + "," + profile(),
    profile() + "]",
    f"\n {profile()}\t",
]
CATALOG = [
    (
        20,
        "Trade",
        [
            {"id": "sales", "title": "Sales"},
            {"id": "cafe", "title": "Café"},
            {"id": "qa", "title": "Tests"},
        ],
    ),
    (
        3,
        "Tech",
        [
            {"id": "software", "title": "Software"},
            None,
            {"id": "qa", "title": "QA"},
            {"title": "No id"},
        ],
    ),
    (7, "Empty", []),
    (
        21,
        "Rest",
        [
            {"id": "law", "title": "SALES"},
            {"id": "art", "title": "Art / Craft"},
            {"id": "untitled"},
        ],
    ),
]


class _EdgeCaseGenerator(random.Random):
    def mostly(self, common: list, rare: list):
        return self.choice(common if self.random() < 0.8 else rare)

    def hot(self, values: list):
        """Simulate a hot key: return the first value a third of the time, otherwise sample uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def some(self, values: list) -> list:
        return self.choices([*values, None], k=self.choice([0, 1, 1, 2, 2, 3, 5, 12]))

    def places(self) -> list:
        return self.some(LOCATIONS) + self.choice(
            [[], [], [], [], ["paris"], ["paris"], ["paris"], ["remote"]]
        )

    def moment(self):
        """Return a nullable timestamp, usually near a midnight cooldown boundary."""
        days = self.choice([-4, 0, 1, 3, 4, 7, 10, 14, 15, 30, 31, 45, 20000])
        offset = self.choice([0, -1, 1, 60_000_000, 12 * 3600_000_000])
        return self.mostly(
            [at("2024-02-01") - timedelta(days=days, microseconds=-offset)],
            [None, at("2024-01-29")],
        )

    def document(self) -> str | None:
        if self.random() < 0.08:
            return self.choice(MALFORMED_DOCUMENTS)
        edge_case_years = [
            ABSENT,
            None,
            "",
            "4",
            "+2",
            " 3",
            "3\n",
            2.5,
            "2.5",
            3.0,
            1e30,
            -1,
            LARGEST,
            SMALLEST,
        ]
        edge_case_years += [LARGEST + 1, "many", True, [3], {"years": 3}, "[3]"]
        statuses = ["experience_position"] * 3 + [
            "student_position",
            "no_experience_position",
        ]
        interests = [
            "no_management",
            "management_only",
            "management_and_individual",
            ABSENT,
        ]
        return profile(
            state=self.mostly(
                ["completed"], ["completed", "Completed", "paused", None, ["completed"]]
            ),
            fullName=self.mostly(
                ["Sam Example"], [ABSENT, None, "[hidden]", "{}", ["Sam"], {}, 7, False]
            ),
            status=self.mostly(
                statuses,
                [ABSENT, None, "", "other", '"student_position"', statuses[:1], 1],
            ),
            minExperience=self.mostly(list(range(6)), edge_case_years),
            maxExperience=self.mostly(list(range(9)), edge_case_years),
            degree=self.mostly(
                ["B.Sc", "M.Sc"], [ABSENT, None, '""B.Sc"', '"', ["B.Sc"]]
            ),
            managementInterest=self.mostly(
                interests, [None, "", "unsure", '"management_only"', ["no_management"]]
            ),
            managementLevel=self.mostly(
                [self.some(LEVELS)], [ABSENT, None, "team_lead"]
            ),
            domains=self.mostly(
                [self.some(DOMAINS)],
                [ABSENT, None, "software", '["software"]', [7, True]],
            ),
            locations=self.mostly(
                [self.places()],
                [ABSENT, None, "paris", [None], [" Paris\u00a0", "REMOTE", "oslo"]],
            ),
        )


def generate_tables(seed: int = 1) -> dict[str, list]:
    rng = _EdgeCaseGenerator(seed)
    user_ids = [f"u{i}" for i in range(150)]
    job_ids = ["7", "007", "", *map(str, range(10, 60))]
    urls = [f"https://jobs.example/{i}" for i in range(40)] + ["", None]
    source_urls = [f"https://board.example/{i}" for i in range(70)] + [
        "",
        None,
        urls[1],
    ]

    def make_clean_job() -> dict:
        return job(
            rng.hot([*job_ids, None, None, None]),
            job_title=rng.choice(TITLES),
            job_url=rng.hot(urls),
            is_student_job=rng.choice([True, False, None]),
            required_degrees=rng.mostly([rng.some(["B.Sc", "M.Sc", ""])], [None]),
            experience_levels=rng.mostly(
                [rng.some([0, 0, *range(9), -1, 101, 256, LARGEST, SMALLEST])], [None]
            ),
            locations=rng.mostly([rng.places()], [None, LOCATIONS]),
            domains=rng.mostly([rng.some(DOMAINS)], [None, DOMAINS]),
            leadership_levels=rng.choice([None, [], rng.some(LEVELS)]),
        )

    def make_raw_job() -> dict:
        locations = [
            "Paris",
            " new\u2003 YORK",
            "São Tomé\ufeff",
            "A",
            "B",
            "AB",
            "1:a",
            "*job",
            "",
            " ",
        ]
        scopes = [
            "Software",
            " qa",
            "TESTS\u00a0",
            "sales",
            "CAFÉ",
            "cafe",
            "Art / Craft",
            "Art/Craft",
            "",
            "Magic",
        ]
        years = [
            "3-5",
            "5 -\u00a03",
            "2+",
            "0",
            "10 years",
            "B.Sc, 1",
            "M.Sc",
            "9" * 30 + "+",
            "1-" + "9" * 30,
            "é3",
        ]
        return posting(
            rng.hot(source_urls),
            title=rng.choice(TITLES),
            url=rng.mostly(
                [rng.hot(urls)], [None, f"https://other.example/{rng.randrange(20)}"]
            ),
            locations=rng.mostly(
                [",".join(filter(None, rng.some(locations)))],
                [None, "Remote", "Paris,"],
            ),
            job_scope=rng.mostly(
                [",".join(filter(None, rng.some(scopes)))], [None, ",", "Sales; QA"]
            ),
            experience_level=rng.mostly(years, [None, "", "300-70000"]),
            leadership_level=rng.choice(
                [None, None, "", " ", "Team  Lead", "DIRECTOR\n", "Team Lead, Director"]
            ),
        )

    def make_send() -> tuple:
        return rng.hot([*user_ids, "gone"]), rng.hot([*job_ids, "closed"]), rng.moment()

    def make_stored_match(user_id: str, job_id: str, sent_at) -> tuple:
        status = rng.choice(
            ["new", "viewed", "dismissed", "saved", "applied", "NEW", None]
        )
        matched_at = rng.choice([sent_at, rng.moment()])
        note = rng.choice([None, "", "keep\nthis"])
        return (
            user_id,
            job_id,
            status,
            rng.choice(TITLES),
            rng.choice(urls),
            matched_at,
            note,
        )

    def make_profile_change(change_id: int) -> tuple:
        operation = rng.choice(["create", "update", "update", "delete", "DELETE"])
        changed_at = at("2024-02-02") + timedelta(hours=rng.randrange(3))
        return (
            change_id,
            rng.hot([*user_ids, "n1", "n2", "n3"]),
            operation,
            changed_at,
            rng.document(),
        )

    def add_duplicates(rows: list) -> list:
        all_rows = (
            rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)
        )
        return rng.sample(all_rows, len(all_rows))

    documents = [
        profile(
            locations=["remote"],
            domains=[],
            minExperience=0,
            managementInterest="unsure",
        )
    ]
    documents += MALFORMED_DOCUMENTS + [rng.document() for _ in user_ids]
    history = add_duplicates([make_send() for _ in range(2500)])
    pairs = {
        (user_id, job_id): sent_at
        for user_id, job_id, sent_at in history[:900]
        + [make_send() for _ in range(200)]
    }
    legacy = [
        (user_id, int(job_id) if job_id.isdigit() else None, sent_at)
        for user_id, job_id, sent_at in history[:100]
    ]
    legacy += [
        (rng.choice(user_ids), rng.choice([7, -1, LARGEST, None]), rng.moment())
        for _ in range(100)
    ]
    checks = [
        (i, rng.hot([*user_ids, None, "gone"]), rng.hot(source_urls), rng.moment())
        for i in range(300)
    ]
    return {
        "users_raw": list(zip(user_ids, documents)),
        "profile_changes": add_duplicates(
            [make_profile_change(i) for i in rng.sample(range(1000), 150)]
        ),
        "jobs_clean": add_duplicates(
            [job("7"), *(make_clean_job() for _ in range(120)), {}]
        ),
        "jobs_raw": add_duplicates(
            [posting(source_urls[0]), *(make_raw_job() for _ in range(120)), {}]
        ),
        "match_history": history,
        "legacy_history": add_duplicates(legacy),
        "matched_jobs": [
            make_stored_match(*pair, sent_at) for pair, sent_at in pairs.items()
        ],
        "pair_checks": checks,
        "domain_catalog": CATALOG,
    }

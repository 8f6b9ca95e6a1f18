"""Small random tables with frequent ties, nulls, duplicates, orphaned foreign keys and malformed text.

All names, addresses, phone numbers and corrupted lines are synthetic test data.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import chain
from random import Random

BIG = 5_000_000_000
NAMES = [
    "Bo Ames",
    "Ann Bell",
    "Al",
    "Bo ames",
    "Jo Ann Bell",
    "Bo  Ames ",
    " Ames",
    "Ян Азов",
    "𝒜 ｚ",
    "ｚ 𝒜",
    "",
    None,
]
TITLES = [
    "Jug (1999)",
    "Jug (1999) cut",
    "anvil",
    "Anvil",
    'The "Rib", Part 2 (2007)',
    "Ёж (1984) (2001)",
    "𝒜",
    "ｚ",
]
GENRES = ["Drama", "drama", "DRAMA", "Drama ", "Drama\n", "|", "", None]
GENRES += ["Drama|Heist", "Heist||Heist| Heist", "Fable|Satire"]
EMAILS = [f"user{n}@example.org" for n in range(25)] + [
    "USER1@example.org",
    " user1@example.org",
    "",
    None,
]
NOTES = [
    "",
    " ",
    "NULL",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    " pad\t",
    "снимок 🙂",
    "#1",
    None,
]
NOTES += ["two\nlines", "cr\r\nlf\r"]
TAGS = ["slow", " Slow ", "SLOW", "so  slow", "ВЕЧЕР", "вечер", "\tx", " ", None]
EPOCH_SECONDS = [
    None,
    0,
    -1,
    1262303999,
    1262304000,
    1356998399,
    1356998400,
    1735689599,
    1735689600,
    253402300800,
    -(2**40),
]
PRICES = [
    None,
    *map(Decimal, ["0.00", "-1500.50", "0.05", "10.01", "99.99", "1234567.89"]),
]
PRICE_TEXTS = [
    "12.345",
    "5.",
    ".5",
    "-0",
    "-0.001",
    "1e-400",
    "9999999999999999.995",
    "2E+2",
    "NaN",
    "70",
]
# DST edge cases in New York: the second timestamp is nonexistent and the third is ambiguous.
DAYS = [
    datetime(2023, 1, 1),
    datetime(2025, 3, 9, 2),
    datetime(2025, 11, 2, 1),
    datetime(2025, 6, 30, 22),
]
STATUSES = (
    ["planned"] * 5 + ["done"] * 3 + ["cancelled"] * 2 + ["Planned", " done", "", None]
)
BAD_NUMBERS = [
    "",
    " ",
    "+5",
    "1e3",
    "NaN",
    "5.",
    ".5",
    ".",
    "-3",
    "-0",
    "007",
    "1 2",
    "٣",
    "9" * 20,
    "4,5",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables, keyed by table name."""
    rng = Random(seed)
    tables = {
        **_generate_rating_tables(rng),
        **_generate_clinic_tables(rng),
        "dataset_lines": _generate_dataset_lines(rng),
    }
    return {**tables, "form_posts": generate_messy_posts(rng, tables)}


def _generate_rows(rng: Random, count: int, **columns) -> list[dict]:
    """Generate rows with random unique ids. Each column comes from a callable or from repeated shuffles of a list.

    Each shuffle covers every value in the list. The first row, which becomes the hot key, gets the first
    (most typical) value of every list.
    """

    def generate_values(source) -> list:
        if callable(source):
            return [source() for _ in range(count)]
        permutations = [
            rng.sample(source, len(source)) for _ in range(count // len(source) + 1)
        ]
        return [source[0], *chain(*permutations)]

    ids = rng.sample([*range(-2, 2 * count), *range(BIG, BIG + 3)], count)
    return [
        dict(zip(["id", *columns], row))
        for row in zip(ids, *map(generate_values, columns.values()))
    ]


def _make_foreign_keys(rows: list[dict]) -> list:
    """Return foreign key values: one hot key, most of the other ids, one orphaned key and null."""
    ids = [row["id"] for row in rows[: len(rows) * 4 // 5]]
    return [*[ids[0]] * (len(ids) // 2), *ids, 999_999, None]


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(DAYS) + timedelta(minutes=15 * rng.randrange(12))


def _generate_rating_tables(rng: Random) -> dict[str, list[dict]]:
    movies = _generate_rows(
        rng, 45, title=TITLES, year=[None, 1999, 2005, 2006, 2007], genres=GENRES
    )
    users = _generate_rows(
        rng,
        30,
        name=NAMES,
        email=EMAILS,
        gender=["female"] * 4 + ["male"] * 3 + ["Female", None],
        register_date=[
            None,
            date(1500, 2, 28),
            date(2019, 12, 31),
            date(2020, 1, 1),
            date(2020, 5, 5),
        ],
        occupation=["none", "glazier", "Glazier", "", None],
    )
    event_columns = {
        "user_id": _make_foreign_keys(users),
        "movie_id": _make_foreign_keys(movies),
        "timestamp": EPOCH_SECONDS,
    }
    return {
        "movies": movies,
        "users": users,
        "ratings": _generate_rows(
            rng,
            1800,
            **event_columns,
            rating=[None, -1.0, 5.5, *(half_stars / 2 for half_stars in range(11))],
        ),
        "tags": _generate_rows(rng, 150, **event_columns, tag=TAGS),
    }


def _generate_clinic_tables(rng: Random) -> dict[str, list[dict]]:
    def skew_toward(common_value, *rare_values):
        return [common_value] * 9 + list(rare_values)

    def random_visit_time():
        return rng.choice(
            skew_toward(
                _random_timestamp(rng),
                None,
                datetime(2026, 1, 1),
                datetime(2025, 6, 30, 23, 59, 59, 999_999),
            )
        )

    name_columns = {
        "surname": ["Азов", "Азов", "Ёлкин", "azov", " Bell ", "", None],
        "name": skew_toward("Ян", "Ann", "\t", None),
        "patronymic": ["Ильич", " Ильич ", " ", "", "\t", None],
    }
    lookups = _generate_rows(
        rng, 12, kind=["specialization", "category"], name=[*"ABCDEFGHIJ", None]
    )
    ids_by_kind = {
        kind: [row["id"] for row in lookups if row["kind"] == kind]
        for kind in ("specialization", "category")
    }
    services = _generate_rows(
        rng,
        24,
        name=[*"abcdefghijklmn", None],
        category_id=ids_by_kind["category"] * 4
        + ids_by_kind["specialization"][:1]
        + [999, None],
        duration_minutes=[15, 15, 20, 30, 30, 45, 60, 90, 1560, 0, None],
        price=skew_toward(Decimal("50.00"), *PRICES),
    )
    employees = _generate_rows(
        rng,
        30,
        **name_columns,
        specialization_id=ids_by_kind["specialization"] * 4
        + ids_by_kind["category"][:1]
        + [999, None],
        salary_percentage=skew_toward(
            Decimal("33.33"),
            Decimal("50.00"),
            Decimal(0),
            Decimal(100),
            Decimal(101),
            None,
        ),
        hire_date=skew_toward(
            date(2023, 1, 31),
            date(2020, 2, 29),
            date(2025, 12, 31),
            date(2026, 1, 1),
            None,
        ),
        dismissal_date=skew_toward(
            None, date(2023, 1, 31), date(2022, 1, 1), date(2024, 3, 1)
        ),
        status=skew_toward("active", "dismissed", "dismissed", " active", None),
    )
    patients = _generate_rows(
        rng,
        40,
        **name_columns,
        phone=[*(f"+0 (555) 01{n:02}" for n in range(40)), "05550101", "n/a", "", None],
        email=EMAILS * 2 + [None] * 40,
        birth_date=[None, date(1980, 1, 1)],
        registration_date=skew_toward(date(2022, 2, 2), None),
    )
    visit_columns = {
        "patient_id": _make_foreign_keys(patients),
        "employee_id": _make_foreign_keys(employees),
        "service_id": _make_foreign_keys(services),
    }
    visit_columns["notes"] = NOTES
    appointments = _generate_rows(
        rng,
        300,
        **visit_columns,
        appointment_datetime=random_visit_time,
        status=STATUSES,
    )
    unmatched_ids = [None, None, 999_999]
    procedures = _generate_rows(
        rng,
        250,
        **visit_columns,
        appointment_id=unmatched_ids,
        completion_date=random_visit_time,
        actual_price=PRICES,
    )
    for procedure in procedures[:180]:
        appointment = rng.choice(appointments)
        procedure["appointment_id"] = appointment["id"]
        if appointment["appointment_datetime"] and rng.random() < 0.8:
            procedure["employee_id"] = appointment["employee_id"]
            delay = timedelta(seconds=rng.choice([-1, 0, 600, 86_400, 86_401]))
            procedure["completion_date"] = appointment["appointment_datetime"] + delay
    return {
        "clinic_lookups": lookups,
        "services": services,
        "employees": employees,
        "patients": patients,
        "appointments": appointments,
        "procedures_completed": procedures,
    }


def _generate_dataset_lines(rng: Random) -> list[dict]:
    headers = {
        ("a", "movies.csv"): "movieId,title,genres",
        ("a", "movies.txt"): "id,title",
        ("a", "ratings.csv"): "user_id,userId,userid,movieId,rating,ts,timestamp",
        ("a", "ratings.txt"): "userId;movieId;rating",
        ("a", "tags.txt"): "userId\tmovieid\ttag\ttime",
        ("a", "users.txt"): "id|name|email|gender|register_date|occupation",
        ("b c+%/д", "movies.txt"): '\ufeffid; title\u3000;"year";movie_id;genres',
        ("b c+%/д", "ratings.csv"): "\ufeffid; user_id ;movie_id;rating;time;a,b",
        ("b c+%/д", "tags.csv"): "tag,id,userId,movieId",
        ("b c+%/д", "users.csv"): "\ufeffemail|id|register_date| name",
        ("bare", "ratings.csv"): "userId,movieId,rating",
        ("bare", "movies.csv"): "title",
    }
    text_values = {
        "title": [*TITLES, "", " X (2006-2007)", "Y (2010)\xa0"],
        "genres": ["Drama|Heist", ""],
        "tag": ["NULL", "NA", "a; b, c\td", 'so "odd"', "back\\", " pad ", ""],
        "register_date": [
            "2020-02-29",
            "2021-02-29",
            "2020-2-9",
            " 2020-02-09",
            "0000-01-01",
            "1500-01-01",
            "",
        ],
        "name": ["Bo | Ames", " Al ", ""],
    }

    def generate_field(column: str, delimiter: str) -> str:
        numbers = [
            str(rng.randrange(30)),
            str(rng.randrange(6)),
            f" {rng.randrange(6)}\xa0",
            rng.choice(BAD_NUMBERS),
        ]
        value = rng.choice(text_values.get(column.strip(), numbers))
        needs_quotes = delimiter in value or '"' in value or rng.random() < 0.1
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    files = {
        ("words", "genres.txt"): [
            "\ufeffFable",
            "",
            " fable\xa0",
            "Fable",
            "\ufeffFable",
            "a,b",
            "none",
        ]
    }
    files["a", "occupation.txt"] = ["", "glazier", "  ", '"glazier"', "glazier "]
    for (folder, name), header in headers.items():
        delimiter = max(",;\t|", key=header.count)
        records = [
            [generate_field(column, delimiter) for column in header.split(delimiter)]
            for _ in range(60)
        ]
        ragged_lines = [
            delimiter.join(rng.choice([r] * 7 + [r[:2], [*r, "extra"], [], [" "]]))
            for r in records
        ]
        files[folder, name] = (
            [header]
            if (folder, name) == ("bare", "ratings.csv")
            else [header, *ragged_lines]
        )
    lines = [
        {"folder": folder, "file_name": name, "line_no": line_no, "line": line}
        for (folder, name), content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    rng.shuffle(lines)
    return [{"line_id": index, **line} for index, line in enumerate(lines)]


def generate_messy_posts(
    rng: Random, tables: dict[str, list[dict]], count: int = 1200
) -> list[dict]:
    """Generate posts of every form type that repeatedly target the same rows and time slots, with some duplicates."""

    def add_noise(*values):
        value = values[0] if rng.random() < 0.85 else rng.choice(values)
        return value if value is None or rng.random() < 0.9 else f"\t{value} \r\n"

    def random_id_string(table: str) -> str:
        key = rng.choice(tables[table])["id"]
        return add_noise(str(key), f"0{key}", f"{key}.0", "999", "", None)

    def random_target_keys(table: str, id_column: str) -> dict:
        row = rng.choice(tables[table][:60])
        future_id = max(other["id"] for other in tables[table]) + rng.randrange(1, 20)
        return {
            id_column: rng.choice(
                [row["id"], row["id"], row["id"], future_id, None, None]
            ),
            "employee_id": (
                row["employee_id"] if rng.random() < 0.85 else random_employee_id()
            ),
        }

    def random_employee_id():
        ids = [row["id"] for row in tables["employees"]]
        return rng.choice(
            [*ids, 70, 71, 72, max(*ids, 999_999) + rng.randrange(4), None]
        )

    def random_timestamp_string() -> str:
        valid_timestamp = _random_timestamp(rng).strftime(
            rng.choice(["%Y-%m-%dT%H:%M", "%Y-%m-%d %H:%M:%S"])
        )
        return add_noise(
            valid_timestamp,
            "2025-02-30T10:00",
            "2025-01-01T24:00",
            "2025-01-01",
            "2025-01-01T10:00:60",
            None,
        )

    def random_date_string() -> str:
        return add_noise(
            rng.choice(["2020-02-29", "2023-01-31", "2024-06-01"]),
            "2025-13-45",
            "2025-1-1",
            "2025",
            None,
        )

    def make_visit_fields() -> dict:
        return {
            "patient_id": random_id_string("patients"),
            "service_id": random_id_string("services"),
            "notes": rng.choice(NOTES),
        }

    def make_employee_save():
        percentage = add_noise(
            "40",
            "100.004",
            "100.005",
            "0.004",
            "0.005",
            "+4e1",
            "-5",
            "1e400",
            "abc",
            None,
        )
        name_fields = {
            "surname": add_noise("Bell", " ", None),
            "name": add_noise("Ann", "", None),
            "patronymic": rng.choice(NOTES),
        }
        status = add_noise(rng.choice(["active", "dismissed"]), "Active", None)
        employment_fields = {
            "specialization_id": random_id_string("clinic_lookups"),
            "hire_date": random_date_string(),
            "dismissal_date": random_date_string(),
        }
        target_keys = {
            "employee_id": rng.choice(
                [random_employee_id(), random_employee_id(), None]
            )
        }
        return target_keys, {
            **name_fields,
            **employment_fields,
            "salary_percentage": percentage,
            "status": status,
        }

    def make_procedure_save():
        target_keys = random_target_keys("procedures_completed", "procedure_id")
        employee_appointment_ids = [
            row["id"]
            for row in tables["appointments"][:80]
            if row["employee_id"] == target_keys["employee_id"]
        ]
        appointment_id = rng.choice([*employee_appointment_ids, 3])
        price = add_noise(rng.choice(PRICE_TEXTS))
        linked_appointment = add_noise(
            rng.choice([str(appointment_id), f"00{appointment_id}", None]),
            f"+{appointment_id}",
            "9" * 20,
            " ",
        )
        return target_keys, {
            **make_visit_fields(),
            "linked_appointment": linked_appointment,
            "completion_date": random_timestamp_string(),
            "actual_price": price,
        }

    def make_movie_fields() -> dict:
        year = add_noise("2007", "1999", "99", "20x7", None)
        return {"title": rng.choice([*TITLES, "New", " ", "", None]), "year": year}

    def make_user_add():
        user_fields = {
            "surname": add_noise("Bell", "", None),
            "name": add_noise("Ann", ""),
            "gender": add_noise("female", "x", None),
        }
        return {}, {
            **user_fields,
            "email": rng.choice(EMAILS),
            "occupation": rng.choice(["glazier", "pilot", "", None]),
        }

    def make_appointment_save():
        fields = {
            **make_visit_fields(),
            "appointment_datetime": random_timestamp_string(),
            "status": rng.choice(STATUSES),
        }
        return random_target_keys("appointments", "appointment_id"), fields

    def make_employee_rekey():
        return {
            "employee_id": random_employee_id(),
            "new_employee_id": rng.choice([70, 71, 72, 999_999, random_employee_id()]),
        }, None

    def make_movie_add():
        return {}, {
            **make_movie_fields(),
            "genres": rng.choice([None, [], ["Drama", "Drama", None, "", "Noir"]]),
        }

    def make_review_add():
        review_fields = {
            "rating": add_noise("4.5", "5.1", *BAD_NUMBERS),
            "review_text": rng.choice(NOTES),
        }
        return {}, {**make_movie_fields(), **review_fields, "email": rng.choice(EMAILS)}

    # Map each form to its sampling weight and a factory that returns its target keys and fields.
    factories = {
        "employee_save": (8, make_employee_save),
        "appointment_save": (30, make_appointment_save),
        "procedure_save": (20, make_procedure_save),
        "employee_dismiss": (
            4,
            lambda: (
                {"employee_id": random_employee_id()},
                {"dismissal_date": random_date_string()},
            ),
        ),
        "employee_delete": (2, lambda: ({"employee_id": random_employee_id()}, None)),
        "employee_rekey": (3, make_employee_rekey),
        "appointment_delete": (
            4,
            lambda: (random_target_keys("appointments", "appointment_id"), None),
        ),
        "procedure_delete": (
            4,
            lambda: (random_target_keys("procedures_completed", "procedure_id"), None),
        ),
        "user_delete": (
            1,
            lambda: (
                {"user_id": rng.choice(_make_foreign_keys(tables["users"]))},
                None,
            ),
        ),
        "movie_delete": (
            3,
            lambda: (
                {
                    "movie_id": rng.choice(
                        [*_make_foreign_keys(tables["movies"][::-1]), 999_999]
                    )
                },
                None,
            ),
        ),
        "user_add": (5, make_user_add),
        "movie_add": (3, make_movie_add),
        "review_add": (12, make_review_add),
    }
    posts = []
    for index, form in enumerate(
        rng.choices(
            list(factories), [weight for weight, _ in factories.values()], k=count
        )
    ):
        target_keys, fields = factories[form][1]()
        posts.append(
            {
                "seq": 3 * index,
                "posted_at": _random_timestamp(rng),
                "form": form,
                **target_keys,
                "fields": fields,
            }
        )
    posts += rng.sample(posts, count // 10)
    rng.shuffle(posts)
    return posts

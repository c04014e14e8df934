"""Small test datasets. All names, titles and payments are synthetic."""

import random
from datetime import datetime, timedelta

# A dataset small enough to compute the expected reports by hand. It has duplicate category, city
# and actor names, a null film title, an open rental, and two rentals on the night US DST began.
SHOP_TABLES = {
    "category": list(
        enumerate(["Children", "Drama", "Comedy", "Drama", "Empty", "children"], 1)
    ),
    "film": list(
        enumerate(
            ["Amber", "Basalt", "Cobalt", "Dune", None, "Ember", "Flint", "Flint"], 1
        )
    ),
    "film_category": [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
        (1, 3),
        (6, 2),
        (7, 4),
        (8, 6),
    ],
    "actor": [
        (1, "Ann", "Lee"),
        (2, "Ann", "Lee"),
        (3, "Bo", "Kim"),
        (4, "Cy", None),
        (5, "Di", "Fox"),
        (6, "Ed", "Orr"),
        (7, "Flo", "Ray"),
        (8, "Gil", "Poe"),
        (9, "Hal", "Ng"),
        (10, "Ida", "Wu"),
        (11, "Jo", "Ash"),
        (12, "Kit", "Roe"),
    ],
    "film_actor": [
        (actor_id, film_id)
        for film_id, actor_ids in {
            1: [1, 2, 3, 4, 5],
            2: [1, 2, 3, 4],
            3: [1, 2, 3, 6, 7, 8, 9, 10, 11, 12],
            4: [1, 3],
            5: [5],
            8: [5],
        }.items()
        for actor_id in actor_ids
    ],
    "inventory": [(1, 1), (2, 1), (3, 2), (4, 3), (5, 6), (6, 4), (7, None)],
    "rental": [
        (1, 1, 1, "2024-03-01 08:00", "2024-03-01 18:00"),
        (2, 3, 5, "2024-03-09 12:00", "2024-03-10 14:30"),
        (3, 5, 3, "2024-03-01 00:00", "2024-03-02 06:00"),
        (4, 5, 2, "2024-03-03 10:00", "2024-03-03 12:15:00.9"),
        (5, 4, 2, "2024-03-10 02:30", "2024-03-10 03:30"),
        (6, 5, 4, "2024-03-15 00:00", "2024-03-19 04:00"),
        (7, 2, 1, "2024-03-20 09:00", None),
    ],
    "payment": [
        (1, 1, "2.99"),
        (2, 1, "2.99"),
        (3, 2, "4.99"),
        (4, 3, "5.99"),
        (5, 4, "0.99"),
        (6, 6, "3.99"),
        (7, 7, "0.99"),
        (8, None, "99.99"),
    ],
    "rental_customer": [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 0),
        (4, 4, 1),
        (5, 5, 0),
        (6, 1, 0),
        (7, 2, None),
        (8, 3, 2),
        (9, None, 0),
    ],
    "address": [(key, key) for key in range(1, 7)],
    "city": list(
        enumerate(["Avon", "Ash-Vale", "Port-Elm", "alton", "Avon", "Zed"], 1)
    ),
}

# Escapes make confusables visible: composed and combining accents, a Cyrillic A and an en dash.
_CATEGORIES = [
    "Children",
    "Children",
    "children",
    "Children ",
    "Caf\xe9",
    "Cafe\u0301",
    None,
    "",
]
_CITIES = [
    "Avon",
    "Avon",
    "Ash-Vale",
    " Avon",
    "a-b",
    "\u0410\u2013Z",
    "50%_off",
    "",
    None,
    None,
]
_TITLES = [
    "Dune",
    " dune ",
    "Dnue",
    "Düne",
    "Du\U0001f3acne",
    "Dunes 2",
    "X",
    "",
    " ",
    None,
]
_NAMES = [
    "Ann",
    "ANN",
    " Ann",
    "Ann  Lee",
    "Lee",
    "Zo\xeb",
    "Zoe\u0308",
    "Zoe",
    "",
    None,
]
_AMOUNTS = ["2.99", "2.99", "-2.99", "0.00", "4.50", "9999999999.99", None]
_HOUR = timedelta(hours=1)
_TICK = timedelta(microseconds=1)
_DURATIONS = [hours * _HOUR for hours in (-30, 0, 0, 1, 24, 48, 72, 72, 2160)]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random tables with nulls, duplicates, ties, orphan keys, skew and boundary times."""
    rng = random.Random(seed)

    def id_range(count: int) -> range:
        return range(-2, count - 2)

    def random_fk(count: int) -> int | None:
        return rng.choices(
            [rng.choice(id_range(count)), 0, None, 2**40], [12, 6, 1, 1]
        )[0]

    def add_random_offset(timestamp: datetime | None) -> datetime | None:
        if timestamp is None or rng.random() < 0.12:
            return None
        return timestamp + rng.choice(_DURATIONS) + rng.choice([-1, 0, 0, 1]) * _TICK

    def make_rental() -> tuple:
        days = rng.choice([0, 0, rng.randrange(-9, 9), rng.randrange(-200, 90)])
        start = add_random_offset(
            datetime(2024, 3, 10, rng.choice([0, 2, 2])) + timedelta(days)
        )
        return random_fk(60), random_fk(25), start, add_random_offset(start)

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    def make_payment(payment_id: int) -> tuple:
        rental_id = random_fk(len(rentals))
        start = rentals[rental_id][2] if rental_id in rentals else None
        return (
            payment_id,
            rental_id,
            rng.choice(_AMOUNTS),
            add_random_offset(start or datetime(2024, 1, 31)),
        )

    def make_change(change_id: int) -> tuple:
        op = rng.choice(["insert", "update", "delete", "DELETE"])
        row = (None,) * 4 if op == "delete" else make_rental()
        rental_id = rng.choice([0, rng.randrange(60), 2**33 + rng.randrange(20)])
        return change_id, op, datetime(2024, 7, rng.randint(1, 21)), rental_id, *row

    rentals = {rental_id: make_rental() for rental_id in id_range(900)}
    return {
        "category": list(zip(id_range(9), [*_CATEGORIES, "Unused"])),
        "city": list(zip(id_range(10), _CITIES)),
        "film": [
            (
                film_id,
                rng.choice(_TITLES),
                rng.choice(_TITLES),
                rng.choice([0, 2, 3, 3, None]),
            )
            for film_id in id_range(30)
        ],
        "film_category": with_duplicates(
            [(random_fk(30), random_fk(8)) for _ in range(50)]
        ),
        "actor": [
            (actor_id, rng.choice(_NAMES), rng.choice(_NAMES))
            for actor_id in id_range(35)
        ],
        "film_actor": with_duplicates(
            [(random_fk(35), random_fk(30)) for _ in range(120)]
        ),
        "inventory": [(inventory_id, random_fk(30)) for inventory_id in id_range(75)],
        "address": [(address_id, random_fk(10)) for address_id in id_range(20)],
        "rental_customer": [
            (key, random_fk(20), rng.choice([0, 1, 1, 2, None])) for key in id_range(30)
        ],
        "rental": [(rental_id, *row) for rental_id, row in rentals.items()],
        "payment": with_duplicates(
            [make_payment(payment_id) for payment_id in id_range(700)]
        ),
        "rental_change": with_duplicates(
            [make_change(change_id) for change_id in id_range(150)]
        ),
    }

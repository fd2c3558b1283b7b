"""Synthetic test tables whose ratings follow a known pattern that a model should learn."""

import json
import math
import random

N_USERS, N_BUSINESSES = 300, 120


def generate_preference_tables(
    n_ratings: int = 6000, n_requests: int = 900, taste: float = 0.0
) -> dict[str, list[tuple]]:
    """Generate tables of noisy ratings based on user bias, business quality and an interaction term.

    ``taste`` is added when the user and business indices have the same parity, and subtracted otherwise.
    """
    rng = random.Random(11)
    user_biases = [rng.gauss(0, 0.6) for _ in range(N_USERS)]
    qualities = [rng.gauss(3.3, 0.6) for _ in range(N_BUSINESSES)]

    def generate_ratings(count):
        for _ in range(count):
            user = rng.randrange(N_USERS)
            business = 0 if rng.random() < 0.1 else rng.randrange(N_BUSINESSES)
            mean_rating = (
                user_biases[user]
                + qualities[business]
                + (taste if (user + business) % 2 else -taste)
            )
            yield f"u{user}", f"b{business}", float(
                min(5, max(1, round(rng.gauss(mean_rating, 0.4))))
            )

    def add_line_numbers(rows):
        return [(line_no, *row) for line_no, row in enumerate(rows)]

    def to_csv_lines(rows):
        return add_line_numbers(
            [
                ("user_id,business_id,stars",),
                *((",".join(map(str, row)),) for row in rows),
            ]
        )

    def to_json_lines(rows, *keys):
        return add_line_numbers(
            (json.dumps(dict(zip(keys, row, strict=True))),) for row in rows
        )

    ratings = list(generate_ratings(n_ratings))
    requests = list(generate_ratings(n_requests))
    edge_cases = [
        (None, "b1", 4.0),
        ("u1", None, 2.0),
        ("u1", "b1", math.nan),
        ("u2", "b2", None),
        ("", "", 10.0),
    ]
    users = [
        (f"u{user}", round(3.3 + bias, 2), rng.randint(1, 90), rng.randint(0, 5))
        for user, bias in enumerate(user_biases)
        if user % 25
    ]
    businesses = [
        (f"b{business}", round(2 * quality) / 2, rng.randint(3, 500))
        for business, quality in enumerate(qualities)
        if business % 25 != 1
    ]
    return {
        "ratings": add_line_numbers((*row, None) for row in ratings + edge_cases),
        "requests": add_line_numbers(
            (*row, None)
            for row in [*requests, *edge_cases, ("new", "b1", 3.0), ("u1", "new", 3.0)]
        ),
        "new_ratings": 2
        * add_line_numbers(
            (user, business, 1.0, None)
            for user, business, _ in generate_ratings(n_ratings // 3)
        ),
        "user_profiles": add_line_numbers([*users, ("u1", math.nan, 1, 1)]),
        "business_profiles": add_line_numbers((*row, None) for row in businesses),
        "train_lines": to_csv_lines([*ratings, ("u1", "b1", "five")]),
        "test_lines": to_csv_lines(
            [*requests, ("u1", "b1"), ("new", "new", 3), ("short",)]
        ),
        "user_lines": to_json_lines(
            users, "user_id", "average_stars", "review_count", "fans"
        ),
        "business_lines": to_json_lines(
            businesses, "business_id", "stars", "review_count"
        ),
    }

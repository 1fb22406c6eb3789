"""Small synthetic logs with hot keys, late and duplicate records, and malformed payloads.

Timestamps span the Unix epoch and have microsecond precision. ``seq`` ranges from negative values
to beyond the 32-bit limit.
"""

import json
import random

from retally.plans.archive import MESSAGE_SCHEMA
from retally.plans.outbox import SEND_SCHEMA
from retally.streaming import topics
from tests.support import append_file, make_record

DAY_MS = 86_400_000

MALFORMED_JSON = [
    None,
    "",
    "{",
    "null",
    "7",
    "{'user_id':1,'book_id':2}",
    '[{"book_id":1}]',
    "{}",
]
EDGE_CASE_ACTIONS = [
    '{"user_id":1,"book_id":2,"rating":3} trailing',
    '{"user_id":1,"book_id":2,"rating":3}{"user_id":1,"book_id":2}',
    '{"user_id":"a-b","book_id":"c","rating":1}',
    '{"user_id":"a","book_id":"b-c"}',
    '{"user_id":"","book_id":"","rating":0}',
    '{"user_id":"null","book_id":"\\u00e9\\t😀","rating":-1.50}',
    '{"user_id":3,"book_id":"￮","rating":2.5e0}',
    '{"user_id":2,"book_id":1,"rating":"4"}',
    '{"user_id":2,"book_id":1,"rating":{"a":1,"a":2}}',
    '{"user_id":null,"book_id":"only named"}',
    '{"user_id":"never rated","book_id":"never rated","Rating":5}',
    '{"user_id":4,"book_id":2,"rating":5,"rating":null}',
    ' {\n"x": {"rating": 1}, "book_id": 3, "user_id": 5, "rating": 44 }\n',
]
EDGE_CASE_AMOUNTS = [
    '"7"',
    '" -7.75 "',
    '"7,50"',
    "3.9",
    "null",
    "true",
    "false",
    "[1]",
    '"1e2"',
    "2e1",
]
EDGE_CASE_COLOUR_LINES = [
    None,
    "",
    "eve,",
    "eve,,,",
    "a,",
    ",red",
    "x,red,more",
    "x,Red",
    "x,red\n",
    "é,,red",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "   ",
    " A  b  ",
    "a\tb a\nb",
    "ÉCOLE Привет かな 😀!",
    "a b",
]


def log(seed, size, make_key_value):
    """Generate ``size`` log records with keys and values from ``make_key_value(rng)``."""
    rng = random.Random(seed)
    seq, time_ms, records = -(10**9), -2 * DAY_MS, []
    for _ in range(size):
        seq += rng.choice([1, 1, 7, 10**8])
        time_ms += rng.choice([0, 0.25, 10_000, 30_000, 1_800_000, 1_800_000.001])
        if records and rng.random() < 0.05:
            records.append((seq, *rng.choice(records)[1:]))
        else:
            key, value = make_key_value(rng)
            delay_ms = rng.choice([0] * 12 + [29_999, 3_600_000, DAY_MS, 3 * DAY_MS])
            records.append(make_record(seq, value, time_ms - delay_ms, key))
    return records


def rating_actions(seed=1, size=900):
    def make_key_value(rng):
        if rng.random() < 0.12:
            return None, rng.choice(MALFORMED_JSON + EDGE_CASE_ACTIONS)
        user_id = rng.randrange(25)
        book_id = rng.randrange(60)
        user_id, book_id = rng.choice([(0, 0), (1, book_id), (user_id, book_id % 8)])
        rating = rng.choice([None, 1, 2, 3, 4, 4.0, 4.5, 5])
        payload = {
            "user_id": rng.choice([user_id, str(user_id)]),
            "book_id": book_id,
            "rating": rating,
        }
        return rng.choice([None, str(book_id)]), json.dumps(payload)

    return log(seed, size, make_key_value)


def account_transactions(seed=2, size=500):
    def make_key_value(rng):
        customer = rng.choice(
            ["hot", "hot", "hot", "hot", "Hot", "hot ", "", "poor", "rich", None]
        )
        if rng.random() < 0.06:
            return customer, rng.choice(
                [*MALFORMED_JSON, '{"amount":1}', '{"time":1,"name":"x"}']
            )
        amount_by_customer = {
            "poor": rng.randint(-90, 60),
            "rich": rng.choice([1, 1, -1]) * (2**31 - 1),
        }
        amount = rng.choice(
            [amount_by_customer.get(customer, rng.randint(-60, 90))] * 40
            + EDGE_CASE_AMOUNTS
        )
        time = rng.choice([rng.randint(-500, 5000), "null", '"12"'])
        return customer, f'{{"name":"n\\u00e4me","amount":{amount},"time":{time}}}'

    return log(seed, size, make_key_value)


def colour_lines(seed=3, size=400):
    def make_key_value(rng):
        line = f"{rng.choice([0, rng.randrange(30)])},{rng.choice(['red', 'green', 'blue', 'pink'])}"
        return None, rng.choice([line] * 50 + EDGE_CASE_COLOUR_LINES)

    return log(seed, size, make_key_value)


def text_lines(seed=4, size=200):
    def make_key_value(rng):
        line = " ".join(
            rng.choice(["the", "The", f"w{rng.randrange(40)}"]) for _ in range(6)
        )
        return None, rng.choice([line] * 30 + EDGE_CASE_TEXTS)

    return log(seed, size, make_key_value)


def generate_transaction_sends(seed=5, size=120):
    rng = random.Random(seed)
    names = ["hot", "hot", "new", None, 'quo"te\\', "tab\tbed", "é😀/"]
    sends = [
        (
            send_id,
            rng.choice(names),
            rng.choice([None, -5, 9, 2**31 - 1]),
            rng.choice([None, 7000]),
        )
        for send_id in [-(2**63), 2**63 - 1, *range(size)]
    ]
    return sends + [sends[5]] * 60 + sends[::3]


def generate_broker_messages(seed=6):
    """Distribute the four logs across skewed partitions with independent offsets."""
    rng = random.Random(seed)
    records_by_topic = {
        topics.RATING_ACTIONS: rating_actions(),
        topics.TRANSACTIONS: account_transactions(),
        topics.COLOUR_LINES: colour_lines(),
        topics.TEXT_LINES: text_lines(),
    }
    messages = []
    for topic, records in records_by_topic.items():
        offsets = [2**32, 0, 900]
        for _, *fields in records:
            partition = rng.choice([0, 0, 0, 1, 2])
            offsets[partition] += rng.choice([0, 1, 1, 1, 5, 100_000])
            messages.append(
                (rng.getrandbits(60), topic, partition, offsets[partition], *fields)
            )
    return messages


def write_datasets(data_dir):
    for generate_records in (
        rating_actions,
        account_transactions,
        colour_lines,
        text_lines,
    ):
        records = generate_records()
        random.Random(0).shuffle(records)
        append_file(data_dir / f"{generate_records.__name__}.parquet", records[::2])
        append_file(data_dir / f"{generate_records.__name__}.parquet", records[1::2])
    append_file(
        data_dir / "transaction_sends.parquet",
        generate_transaction_sends(),
        SEND_SCHEMA,
    )
    append_file(
        data_dir / "broker_messages.parquet", generate_broker_messages(), MESSAGE_SCHEMA
    )
    documents = [(seq, value) for seq, _, _, value in text_lines()]
    append_file(data_dir / "documents.parquet", documents, "doc_id bigint, text string")

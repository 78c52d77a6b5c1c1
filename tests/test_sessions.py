"""Shopping sessions of a live topic and active users from daily summaries."""

import datetime as dt
import json
import random
from spendstate.schemas import MESSAGES
from spendstate.sources.topic import publish_segments, read_topic
from spendstate.streaming import jobs, sessions
from spendstate.streaming.daily_users import DailyUsers
from spendstate.streaming.jobs import StreamPaths

T0 = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)


def _message(number, uid, made, published=None, price=1.0):
    """A made-up purchase, made and published so many seconds after T0."""
    at = T0 + dt.timedelta(seconds=made if published is None else published)
    value = {"uid": uid, "item": "x", "price": price, "transaction_id": f"t{number}"}
    value["transaction_ts"] = int(T0.timestamp() + made) * 1000
    return (f"m{number}", at, "sub", {}, json.dumps(value))


def _apply(spark, scratch, rows):
    paths, topic = StreamPaths(scratch), f"{scratch}/topic"
    published = rows if not isinstance(rows, list) else spark.createDataFrame(rows, MESSAGES)
    publish_segments(published, topic, 2)
    for start in (sessions.start_sessions, sessions.start_late_purchases):
        jobs.run_to_end(lambda: start(read_topic(spark, topic, None), paths))
    found = sessions.read_sessions(spark, paths).collect()
    zero = T0.timestamp()
    return sorted(
        (r.uid, r.session_start.timestamp() - zero, r.session_end.timestamp() - zero, r.purchases, r.spend) for r in found
    )


def test_sessions_are_written_once_complete(spark, scratch):
    hour = 3600
    first = [
        _message(1, "a", 0),
        _message(2, "a", 1800),  # exactly the gap: same session
        _message(3, "A", 10),
        _message(4, "a", 1800 + 1801, price=-2.0),  # a second more: the next one
        _message(5, "b", -7 * hour, 0),  # late
        _message(6, "b", 9 * hour, 20),  # made after it was published: counts from then
        ("m7", T0, "sub", {}, "{"),
    ]
    assert _apply(spark, scratch, first) == []
    # A redelivery, and a purchase in time that extends a session of the first run.
    second = [first[1], _message(8, "a", 3700, 3 * hour), first[4]]
    assert _apply(spark, scratch, second) == []
    done = [("A", 10, 10, 1, 1.0), ("a", 0, 1800, 2, 2.0), ("a", 3601, 3700, 2, -1.0), ("b", 20, 20, 1, 1.0)]
    assert _apply(spark, scratch, sessions.heartbeat(spark, T0 + dt.timedelta(hours=9))) == done
    # Redelivered after its session was written: changes nothing.
    assert _apply(spark, scratch, [first[0]]) == done
    late = sessions.read_late_purchases(spark, StreamPaths(scratch)).collect()
    assert [(r.message_id, r.uid, r.event_time.timestamp() - T0.timestamp()) for r in late] == [("m5", "b", -7 * hour)]


def test_days_may_be_added_in_any_order_and_again(spark, scratch):
    rng = random.Random(1)
    day = dt.timedelta(days=1)
    rows = [(f"u{rng.randint(0, 50)}", T0 + rng.randint(0, 9) * day) for _ in range(300)] + [(None, T0), ("u", None)]
    table = spark.createDataFrame(rows, "uid string, at timestamp")
    whole, single = DailyUsers(f"{scratch}/whole"), DailyUsers(f"{scratch}/single")
    whole.add(table)
    for n in [4, 9, 0, 3, 1, 2, 8, 7, 5, 6, 4]:
        single.add(table, T0.date() + n * day, T0.date() + (n + 1) * day)
    found = [sorted(users.rolling(spark, (1, 3)).collect()) for users in (whole, single)]
    assert found[0] == found[1] and sum(row.transactions for row in found[0]) == 300

"""Property tests: bulk plans equal the same requests applied one at a time."""

import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from folio.operators import tokens
from test_tokens import brute_force

USERS = ["u1", "u2"]
PRODUCTS = {"p1": (3, Decimal("100.00"), Decimal("10.00")), "p2": (1, Decimal("50.00"), Decimal("0.00"))}
COUPONS = [
    {"id": "c1", "code": "SALE", "is_enable": True, "value": Decimal("2.00"), "max_value": Decimal("15.00")},
    {"id": "c2", "code": "OFF", "is_enable": False, "value": Decimal("1.00"), "max_value": Decimal("5.00")},
]
ADDRESSES = {"a1"}


def _frames(spark, rows):
    events = [(i + 1, u, a, json.dumps(b)) for i, (u, a, b) in enumerate(rows)]
    ev = spark.createDataFrame(events or [(0, "x", "none", "{}")],
                               "seq bigint, user_id string, action string, body string") \
        .selectExpr("seq", "timestamp_seconds(seq) AS ts", "user_id", "action", "body")
    products = spark.createDataFrame([(k, q, p, d, f"T{k}") for k, (q, p, d) in PRODUCTS.items()],
                                     "id string, quantity int, price decimal(18,2), discount decimal(18,2), "
                                     "title string")
    coupons = spark.createDataFrame([tuple(c.values()) for c in COUPONS],
                                    "id string, code string, is_enable boolean, value decimal(18,2), "
                                    "max_value decimal(18,2)")
    address = spark.createDataFrame([(a,) for a in ADDRESSES], "id string")
    return events, ev, products, coupons, address


token_command = st.one_of(
    st.tuples(st.sampled_from(USERS), st.just("login"),
              st.fixed_dictionaries({"jti": st.sampled_from(["j1", "j2", "j3", "j4"]),
                                     "token_type": st.just("access"), "expires": st.integers(0, 9)})),
    st.tuples(st.sampled_from(USERS), st.just("logout"),
              st.fixed_dictionaries({"jti": st.sampled_from(["j1", "j2", "j3", "j5"])})),
    st.tuples(st.sampled_from(USERS), st.just("logout_all"),
              st.fixed_dictionaries({}, optional={"except_jti": st.sampled_from(["j1", "j2", "j3"])})),
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(token_command, min_size=1, max_size=14))
def test_token_jobs_equal_one_at_a_time(spark, rows):
    events = [(i + 1, u, a, json.dumps(b)) for i, (u, a, b) in enumerate(rows)]
    ev = spark.createDataFrame(events, "seq bigint, user_id string, action string, body string") \
        .selectExpr("seq", "timestamp_seconds(seq) AS ts", "user_id", "action", "body")
    want_tokens, want_status = brute_force(events)
    assert {r.jti: r.revoked for r in tokens.token_table(ev).collect()} == want_tokens
    assert {r.seq: (r.jti, r.revoked) for r in tokens.token_status(ev).collect()} == want_status

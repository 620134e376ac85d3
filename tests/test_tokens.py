import json

from folio.operators import tokens
from folio.plans import tokens as jobs
from folio.sources.tables import Tables


def _events(spark, rows):
    # Made-up request log rows for the test.
    data = [(seq, user, action, json.dumps(body) if isinstance(body, dict) else body)
            for seq, user, action, body in rows]
    return spark.createDataFrame(data, "seq bigint, user_id string, action string, body string") \
        .selectExpr("seq", "timestamp_seconds(seq) AS ts", "user_id", "action", "body")


def brute_force(rows):
    """Apply the commands one at a time in seq order."""
    toks, status = {}, {}
    issued = set()
    for seq, user, action, body in rows:
        try:
            b = json.loads(body) if isinstance(body, str) else body
        except ValueError:
            continue
        if action == "login" and isinstance(b, dict) and isinstance(b.get("jti"), str) \
                and isinstance(b.get("token_type"), str) and isinstance(b.get("expires"), (int, float)) \
                and not isinstance(b.get("expires"), bool):
            issued.add(b["jti"])
    for seq, user, action, body in sorted(set((r[0], r[1], r[2], json.dumps(r[3]) if isinstance(r[3], dict) else r[3]) for r in rows)):
        try:
            b = json.loads(body)
        except (TypeError, ValueError):
            continue
        if not isinstance(b, dict):
            continue
        if action == "login" and isinstance(b.get("jti"), str) and isinstance(b.get("token_type"), str) \
                and isinstance(b.get("expires"), (int, float)) and not isinstance(b.get("expires"), bool):
            toks.setdefault(b["jti"], {"user": user, "revoked": False, "seq": seq})
        elif action == "logout" and isinstance(b.get("jti"), str):
            j = b["jti"]
            status[seq] = (j, j not in issued or (j in toks and toks[j]["revoked"]))
            if j in toks:
                toks[j]["revoked"] = True
        elif action == "logout_all":
            e = b.get("except_jti") if isinstance(b.get("except_jti"), str) else None
            if e is not None:
                status[seq] = (e, e not in issued or (e in toks and toks[e]["revoked"]))
            for j, t in toks.items():
                if t["user"] == user and t["seq"] < seq and j != e:
                    t["revoked"] = True
    return {j: t["revoked"] for j, t in toks.items()}, status


ROWS = [
    (1, "u1", "login", {"jti": "a", "token_type": "access", "expires": 100}),
    (2, "u1", "login", {"jti": "b", "token_type": "refresh", "expires": 200}),
    (3, "u2", "logout", {"jti": "a"}),
    (4, "u2", "logout", {"jti": "zz"}),
    (5, "u1", "login", {"jti": "c", "token_type": "access", "expires": 300}),
    (6, "u1", "logout_all", {"except_jti": "c"}),
    (7, "u1", "logout_all", {"except_jti": "c"}),
    (8, "u1", "login", {"jti": "d", "token_type": "access", "expires": 300}),
    (9, "u1", "logout_all", {"except_jti": "d"}),
    (10, "u1", "logout", {"jti": "c"}),
    (11, "u3", "logout", {"jti": "e"}),
    (12, "u3", "login", {"jti": "e", "token_type": "access", "expires": "300"}),
    (13, "u3", "login", {"jti": "f", "token_type": "access", "expires": 5}),
    (14, "u3", "logout_all", {}),
    (15, "u3", "login", '{"jti": "g", "token_ty'),
    (16, "u1", "logout_all", {"except_jti": "b"}),
]


def test_revocation_matches_one_at_a_time(spark):
    want_tokens, want_status = brute_force(ROWS)
    ev = _events(spark, ROWS + ROWS[:3])
    got = {r.jti: r.revoked for r in tokens.token_table(ev).collect()}
    assert got == want_tokens
    got_status = {r.seq: (r.jti, r.revoked) for r in tokens.token_status(ev).collect()}
    assert got_status == want_status


def test_revocation_matches_on_shop_log(spark, small_dir):
    events = Tables(spark, small_dir).shop_events
    rows = [(r.seq, r.user_id, r.action, r.body) for r in events.collect()]
    want_tokens, want_status = brute_force(rows)
    got = {r.jti: r.revoked for r in jobs.token_revoke_job(spark, small_dir).collect()}
    assert got == want_tokens
    got_status = {r.seq: (r.jti, r.revoked) for r in jobs.token_status_job(spark, small_dir).collect()}
    assert got_status == want_status


def test_prune_keeps_expiry_at_as_of(spark):
    t = spark.createDataFrame([("a", 10), ("b", 9), ("c", 11)], "jti string, expires bigint")
    assert sorted(r.jti for r in tokens.token_prune(t, 10).collect()) == ["a", "c"]


def test_token_commands_latest_applicable_wins(spark):
    toks = spark.createDataFrame([("a", "u1", False), ("b", "u1", False), ("c", "u2", True), ("d", "u3", False)],
                                 "jti string, user_identity string, revoked boolean")
    cmds = spark.createDataFrame([
        (1, "revoke", "a", None), (2, "revoke_others", "b", "u1"), (3, "restore", "a", None),
        (4, "restore", "c", None), (5, "revoke_user", None, "u2"), (6, "revoke", "zz", None),
    ], "seq bigint, kind string, jti string, user_identity string")
    out = {r.jti: r.revoked for r in tokens.apply_token_commands(toks, cmds).collect()}
    assert out == {"a": False, "b": False, "c": True, "d": False}

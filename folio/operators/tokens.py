"""Session tokens derived from the request log: issue, revoke, audit and prune.

A token is issued by a valid login. ``logout`` revokes the token it names (any
user's), ``logout_all`` revokes every earlier token of the caller except the
one it names. Revocation is only by a later command.

Whether a token ends revoked needs only per-jti and per-user aggregates
(``token_table``). When a use must know whether the token was already revoked
at that moment (``token_status``), the latest earlier logout of the jti and the
latest earlier log-out-everywhere of its owner are looked up with block-wise
running values, so tokens are never paired with all of a user's commands and
no window spans a whole user's log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.functions.ordering import running_last
from folio.functions.requests import valid_requests

TOKEN_ACTIONS = ("login", "logout", "logout_all")


def token_commands(events: DataFrame) -> DataFrame:
    """Distinct, valid login/logout/logout_all requests, typed."""
    return valid_requests(events, TOKEN_ACTIONS,
                          ("jti", "token_type", "expires", "except_jti")).select(
        "seq", "user_id", "action", "jti", "token_type", "expires", "except_jti")


def issued_tokens(commands: DataFrame) -> DataFrame:
    """One token per jti from its earliest valid login: jti, token_type, user_identity,
    expires and issued_seq."""
    logins = commands.where(F.col("action") == "login")
    return (logins.groupBy("jti")
            .agg(F.min_by(F.struct("token_type", F.col("user_id").alias("user_identity"), "expires",
                                   F.col("seq").alias("issued_seq")), F.col("seq")).alias("t"))
            .select("jti", "t.*"))


def sweep_summary(commands: DataFrame) -> DataFrame:
    """Per user, from the log-outs-everywhere: the latest command (``last_seq``), the jti it
    spared (``last_except``) and the latest command sparing another jti (``other_seq``).

    For any token of the user, the latest command that does not spare it is
    ``last_seq`` unless the token is ``last_except``, else ``other_seq``; so these
    three aggregates (partial aggregation, no per-user ordering) decide revocation.
    """
    alls = (commands.where(F.col("action") == "logout_all")
            .select(F.col("user_id").alias("user_identity"), "seq", "except_jti"))
    last = alls.groupBy("user_identity").agg(
        F.max("seq").alias("last_seq"),
        F.max_by(F.struct("except_jti"), "seq").alias("__e"))
    last = last.select("user_identity", "last_seq", F.col("__e.except_jti").alias("last_except"))
    other = (alls.join(last, "user_identity")
             .where(~F.col("except_jti").eqNullSafe(F.col("last_except")))
             .groupBy("user_identity").agg(F.max("seq").alias("other_seq")))
    return last.join(other, "user_identity", "left")


def token_table(events: DataFrame) -> DataFrame:
    """The token table after every command: jti, token_type, user_identity, expires, revoked."""
    commands = token_commands(events)
    tokens = issued_tokens(commands)
    logouts = (commands.where(F.col("action") == "logout").groupBy("jti")
               .agg(F.max("seq").alias("__logout")))
    j = tokens.join(logouts, "jti", "left").join(sweep_summary(commands), "user_identity", "left")
    spared = F.col("last_except").eqNullSafe(F.col("jti"))
    by_all = F.when(spared, F.col("other_seq") > F.col("issued_seq")) \
        .otherwise(F.col("last_seq") > F.col("issued_seq"))
    by_logout = F.col("__logout") > F.col("issued_seq")
    return j.select("jti", "user_identity", "token_type", "expires",
                    (F.coalesce(by_logout, F.lit(False)) | F.coalesce(by_all, F.lit(False))).alias("revoked"))


def token_status(events: DataFrame) -> DataFrame:
    """Each token use (a logout, or a logout_all naming the session it keeps): was the
    presented token already revoked by an earlier command, or never issued?

    For a use at seq u of token j (issued at s by user w): a logout of j in (s, u)
    revokes it, and so does a log-out-everywhere of w in (s, u) that does not spare
    j. The latest such command before u is the latest log-out-everywhere of w
    before u, unless that one spares j; then it is the last command of the run
    (of commands sparing the same jti) before it. Both are looked up with
    block-wise running values, so no window spans a whole user.
    """
    commands = token_commands(events)
    tokens = issued_tokens(commands)
    uses = (commands.where((F.col("action") == "logout") |
                        ((F.col("action") == "logout_all") & F.col("except_jti").isNotNull()))
            .select("seq", F.coalesce(F.when(F.col("action") == "logout", F.col("jti")),
                                      F.col("except_jti")).alias("jti")))
    uses = uses.join(tokens.select("jti", "user_identity", "issued_seq"), "jti", "left")

    # Logouts of the same jti: the latest one strictly before the use.
    logouts = commands.where(F.col("action") == "logout").select("jti", "seq", F.col("seq").alias("__l"))
    # Order key 2*seq for a use and 2*seq+1 for a command: a use sees only commands with a
    # smaller seq, never the command it is itself.
    probe = uses.select("jti", "seq", F.lit(None).cast("long").alias("__l"), F.lit(True).alias("__use"))
    marks = logouts.withColumn("__use", F.lit(False))
    stamped = marks.unionByName(probe).withColumn(
        "__o", F.col("seq") * 2 + F.when(F.col("__use"), 0).otherwise(1))
    prior_logout = (running_last(stamped, "jti", "__o", F.when(~F.col("__use"), F.col("__l")), "__last_logout")
                    .where("__use").select("seq", "__last_logout"))

    # Log-outs-everywhere of the token's owner: runs of equal except_jti; each command
    # knows the last command of the run before its own.
    alls = (commands.where(F.col("action") == "logout_all")
            .select(F.col("user_id").alias("user_identity"), "seq", "except_jti"))
    alls = running_last(alls, "user_identity", "seq", F.struct("seq", "except_jti"), "__before", inclusive=False)
    changed = ~F.col("__before.except_jti").eqNullSafe(F.col("except_jti"))
    alls = running_last(alls, "user_identity", "seq", F.when(changed, F.col("__before.seq")), "__run_prev")
    cmd_rows = alls.select("user_identity", "seq",
                           F.struct(F.col("seq").alias("m1"), F.col("except_jti").alias("e1"),
                                    F.col("__run_prev").alias("m2")).alias("__cmd"),
                           F.lit(False).alias("__use"))
    use_rows = uses.where(F.col("user_identity").isNotNull()).select(
        "user_identity", "seq", F.lit(None).cast("struct<m1:bigint,e1:string,m2:bigint>").alias("__cmd"),
        F.lit(True).alias("__use"))
    stamped = cmd_rows.unionByName(use_rows).withColumn(
        "__o", F.col("seq") * 2 + F.when(F.col("__use"), 0).otherwise(1))
    prior_all = (running_last(stamped, "user_identity", "__o", F.when(~F.col("__use"), F.col("__cmd")),
                              "__last_all")
                 .where("__use").select("seq", "__last_all"))

    out = uses.join(prior_logout, "seq", "left").join(prior_all, "seq", "left")
    latest_not_sparing = F.when(F.col("__last_all.e1").eqNullSafe(F.col("jti")), F.col("__last_all.m2")) \
        .otherwise(F.col("__last_all.m1"))
    by_logout = F.coalesce(F.col("__last_logout") > F.col("issued_seq"), F.lit(False))
    by_all = F.coalesce(latest_not_sparing > F.col("issued_seq"), F.lit(False))
    return out.select("seq", "jti", (F.col("issued_seq").isNull() | by_logout | by_all).alias("revoked"))


def token_prune(tokens: DataFrame, as_of: int) -> DataFrame:
    """Drop tokens that expired before ``as_of``, revoked or not (expiring at as_of stays)."""
    return tokens.where(F.col("expires") >= as_of)


def apply_token_commands(tokens: DataFrame, commands: DataFrame) -> DataFrame:
    """Apply revocation commands to a token table (jti, user_identity, revoked, ...).

    ``commands``: seq, kind and its target — ``revoke`` / ``restore`` (jti),
    ``revoke_user`` (user_identity: all of the user's tokens) or ``revoke_others``
    (user_identity and the jti to keep). For each token the latest command that
    applies to it decides; tokens no command reaches keep their flag. Only
    per-jti and per-user aggregates are needed.
    """
    by_jti = (commands.where(F.col("kind").isin("revoke", "restore")).groupBy("jti")
              .agg(F.max("seq").alias("__jseq"), F.max_by("kind", "seq").alias("__jkind")))
    users = commands.where(F.col("kind").isin("revoke_user", "revoke_others")).select(
        "user_identity", "seq", F.when(F.col("kind") == "revoke_others", F.col("jti")).alias("except_jti"))
    last = users.groupBy("user_identity").agg(
        F.max("seq").alias("last_seq"), F.max_by(F.struct("except_jti"), "seq").alias("__e"))
    last = last.select("user_identity", "last_seq", F.col("__e.except_jti").alias("last_except"))
    other = (users.join(last, "user_identity").where(~F.col("except_jti").eqNullSafe(F.col("last_except")))
             .groupBy("user_identity").agg(F.max("seq").alias("other_seq")))
    j = tokens.join(by_jti, "jti", "left").join(last, "user_identity", "left").join(other, "user_identity", "left")
    user_seq = F.when(F.col("last_except").eqNullSafe(F.col("jti")), F.col("other_seq")).otherwise(F.col("last_seq"))
    jti_wins = F.col("__jseq").isNotNull() & (user_seq.isNull() | (F.col("__jseq") > user_seq))
    revoked = (F.when(jti_wins, F.col("__jkind") == "revoke")
               .when(user_seq.isNotNull(), F.lit(True))
               .otherwise(F.col("revoked")))
    return j.withColumn("revoked", revoked).select(*tokens.columns)

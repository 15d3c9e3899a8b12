"""Analysis of failed logins, accepted logins and login sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.clock import (
    DAY,
    MINUTE,
    add_seconds,
    event_date,
    period_index,
    seconds_between,
    to_seconds,
)
from fleetlog.functions.messages import is_accepted_login, is_failed_login
from fleetlog.functions.tags import has_type
from fleetlog.operators.intervals import with_interval_aggregates
from fleetlog.operators.overview import time_range_aggregates
from fleetlog.operators.ranking import Ranking
from fleetlog.operators.salting import join_salted, join_salted_lookup, collect_salts
from fleetlog.operators.sequences import (
    join_as_of,
    with_burst_start,
    with_lag_lead,
    with_sliding_aggregates,
)
from fleetlog.sources import scratch

# Match the last "ACCOUNT from ADDRESS" in a message, since an account name may contain " from ".
_ACCOUNT_ADDRESS_PATTERN = r"(?s)^(?:.* )?([^ ]++ ++from ++[^ ]+)"

_SESSION_OPENED = "session opened for user "
_SESSION_CLOSED = "session closed for user "
_ROOT_COMMAND_PATTERN = r"(?s)\A([^ ]+) ran (.+) as root\z"

_HOST_ADDRESS_KEYS = ["host", "address"]


def remote_failures(events: DataFrame) -> DataFrame:
    """Return failed logins that have a source address, adding ``address`` and ``account``."""
    return _with_account_and_address(events, is_failed_login())


def remote_logins(events: DataFrame) -> DataFrame:
    """Return accepted logins that have a source address, adding ``address`` and ``account``."""
    return _with_account_and_address(events, is_accepted_login())


def failed_logins_by_address(events: DataFrame) -> DataFrame:
    """Count failed logins and distinct targeted hosts and accounts per remote address."""
    return (
        remote_failures(events)
        .groupBy("address")
        .agg(
            F.count("*").alias("attempts"),
            F.count_distinct("host").alias("hosts"),
            F.count_distinct("account").alias("accounts"),
            *time_range_aggregates(),
        )
    )


def targeted_accounts(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top accounts by number of failed remote logins."""
    daily = (
        remote_failures(events)
        .groupBy(event_date(), "account")
        .agg(
            F.count("*").alias("attempts"),
            F.count_distinct("address").alias("addresses"),
            F.count_distinct("host").alias("hosts"),
        )
    )
    ranked = Ranking(("attempts",), ("account",)).numbered(daily, limit, ["event_date"])
    return ranked.select(
        "event_date", "position", "account", "attempts", "addresses", "hosts"
    )


def brute_force_bursts(
    events: DataFrame, gap: int = 5 * MINUTE, min_attempts: int = 5
) -> DataFrame:
    """Find bursts of failed logins at most ``gap`` seconds apart, per host and address.

    Attempts in the same ``gap``-second period always belong to the same burst, so sessionization
    runs on periods rather than individual attempts.
    """
    period_keys = [*_HOST_ADDRESS_KEYS, "period"]
    bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    per_account = scratch.checkpoint(
        remote_failures(events)
        .groupBy(
            *_HOST_ADDRESS_KEYS, period_index("ts", gap).alias("period"), "account"
        )
        .agg(F.count("*").alias("attempts"), *time_range_aggregates())
    )
    periods = per_account.groupBy(period_keys).agg(*bounds, collect_salts("account"))
    burst_periods = with_burst_start(periods, _HOST_ADDRESS_KEYS, gap).drop(
        "first", "last"
    )
    return (
        join_salted(per_account, burst_periods, period_keys, "account")
        .groupBy(*_HOST_ADDRESS_KEYS, "burst_start")
        .agg(
            *bounds,
            F.sum("attempts").alias("attempts"),
            F.count_distinct("account").alias("accounts"),
        )
        .where(F.col("attempts") >= min_attempts)
        .drop("burst_start")
    )


def login_after_failures(
    events: DataFrame, lookback: int = 10 * MINUTE, min_failures: int = 5
) -> DataFrame:
    """Find likely break-ins: accepted logins after repeated failures for the same host and address.

    Failures are counted from ``lookback`` seconds before the login through its second, inclusive.
    """
    logins = remote_logins(events)
    is_failed = is_failed_login()
    is_accepted = is_accepted_login()
    per_second = (
        _with_account_and_address(
            events,
            is_failed | is_accepted,
            is_failed.alias("failed"),
            is_accepted.alias("accepted"),
        )
        .groupBy(*_HOST_ADDRESS_KEYS, "ts")
        .agg(
            F.count_if("failed").alias("failed"),
            collect_salts("id", among=F.col("accepted")),
        )
    )
    aggregates = {
        "failures": F.sum("failed"),
        "first_failure": F.min(F.when(F.col("failed") > 0, F.col("ts"))),
    }
    suspicious = (
        with_sliding_aggregates(
            per_second, _HOST_ADDRESS_KEYS, (-lookback, 0), aggregates
        )
        .where(F.col("salts").isNotNull() & (F.col("failures") >= min_failures))
        .select(*_HOST_ADDRESS_KEYS, "ts", "salts", *aggregates)
    )
    return join_salted(logins, suspicious, [*_HOST_ADDRESS_KEYS, "ts"], "id").select(
        *logins.columns, *aggregates
    )


def login_sessions(events: DataFrame) -> DataFrame:
    """Pair each session open with the next close for its pid, unless the pid is reused first."""
    session_keys = ["host", "process", "pid"]
    message = F.col("message")
    is_open_event = message.contains(_SESSION_OPENED)
    is_close_event = message.contains(_SESSION_CLOSED)
    account = F.when(
        is_open_event, F.regexp_extract(message, f"{_SESSION_OPENED}([^ ]*)", 1)
    )
    per_second = (
        events.where(
            has_type("auth")
            & F.col("pid").isNotNull()
            & (is_open_event | is_close_event)
        )
        .groupBy(*session_keys, "ts")
        .agg(F.min(account).alias("account"), F.bool_or(~is_open_event).alias("closes"))
    )
    is_session_start = F.col("account").isNotNull()
    lead_columns = {"following": (F.struct("ts", is_session_start.alias("opens")), 1)}
    closed_at = F.when(F.col("closes"), F.col("ts")).when(
        ~F.col("following.opens"), F.col("following.ts")
    )
    return (
        with_lag_lead(
            per_second, session_keys, ["ts"], period_index("ts", DAY), lead_columns
        )
        .where(is_session_start)
        .select(
            *session_keys,
            F.col("ts").alias("opened_at"),
            "account",
            closed_at.alias("closed_at"),
        )
        .withColumn("seconds", seconds_between("opened_at", "closed_at"))
    )


def privileged_command_trail(events: DataFrame) -> DataFrame:
    """Attribute each command run as root to a login session and its source address.

    The most recently opened of the account's ``open_sessions`` on the host is chosen. Ties are
    broken by highest pid, then by process name ascending. Unmatched fields are null.
    """
    account, command = (
        F.regexp_extract("message", _ROOT_COMMAND_PATTERN, group) for group in (1, 2)
    )
    sudo_events = events.where(
        (F.col("process") == "sudo") & F.col("message").rlike(_ROOT_COMMAND_PATTERN)
    )
    commands = sudo_events.select(
        "id", "ts", "host", account.alias("account"), command.alias("command")
    )
    sort_keys = -to_seconds("opened_at"), -F.col("pid").cast("long"), "process"
    intervals = sessions_with_addresses(events).select(
        "host",
        "account",
        F.col("opened_at").alias("first"),
        F.col("closed_at").alias("last"),
        F.lit(1).alias("open_sessions"),
        F.struct(*sort_keys, "pid", "opened_at", "address").alias("session"),
    )
    agg_funcs = {"open_sessions": F.sum, "session": F.min}
    return with_interval_aggregates(
        commands, intervals, ["host", "account"], agg_funcs, "id"
    ).select(
        *commands.columns,
        F.zeroifnull("open_sessions").alias("open_sessions"),
        F.col("session.pid").alias("session_pid"),
        "session.opened_at",
        "session.address",
    )


def sessions_with_addresses(events: DataFrame) -> DataFrame:
    """Return ``login_sessions`` with the source ``address`` of each session.

    The address comes from the latest login for the same process and account at or before the
    session start. Ties within a second are broken by highest id.
    """
    session_keys = ["host", "process", "pid", "account"]
    logins = (
        _with_account_and_address(
            events, is_accepted_login(), F.col("process"), F.col("pid")
        )
        .groupBy(*session_keys, "ts")
        .agg(F.max_by("address", "id").alias("address"))
    )
    exclusive_cutoff = add_seconds(F.col("opened_at"), 1)
    sessions = scratch.checkpoint(
        login_sessions(events).withColumn("ts", exclusive_cutoff)
    )
    latest_logins = join_as_of(sessions, logins, session_keys, "login_at").where(
        F.isnotnull("login_at")
    )
    address_lookup = logins.withColumnRenamed("ts", "login_at")
    addresses = join_salted_lookup(
        scratch.checkpoint(latest_logins),
        address_lookup,
        [*session_keys, "login_at"],
        "ts",
    )
    return sessions.join(addresses, [*session_keys, "ts"], "left").drop(
        "ts", "login_at"
    )


def _with_account_and_address(
    events: DataFrame, condition: Column, *extra_columns: Column
) -> DataFrame:
    # There is at most one match, so explode both filters and extracts with one regex evaluation.
    account_address = F.explode(
        F.regexp_extract_all("message", F.lit(_ACCOUNT_ADDRESS_PATTERN), 1)
    ).alias("parties")
    return (
        events.where(condition)
        .select("id", "ts", "host", *extra_columns, account_address)
        .withColumn("address", F.substring_index("parties", " ", -1))
        .withColumn("account", F.substring_index("parties", " ", 1))
        .drop("parties")
    )

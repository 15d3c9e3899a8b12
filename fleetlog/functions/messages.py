"""Expressions that classify login and service events and extract message templates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlog.functions.tags import SERVICE_CHANGE_KEYWORDS, has_type
from fleetlog.functions.text import contains_any_keyword

# Phrases that identify invalid credentials and, more broadly, any failed login.
INVALID_CREDENTIAL_PHRASES = ("failed password", "invalid user")
FAILED_LOGIN_PHRASES = ("failed password", "invalid user", "authentication failure")

WILDCARD = "<*>"

# In these patterns, tokens are delimited only by the ASCII space character.
_SERVICE_UNIT_PATTERN = r"(?<![^ ])[^ ]*\.service(?![^ ])"
_VARIABLE_TOKEN_PATTERN = r"(?<![^ ])[^ 0-9/]*+[0-9/][^ ]*"


def is_failed_login() -> Column:
    """Match any authentication failure."""
    return has_type("auth") & contains_any_keyword("message", FAILED_LOGIN_PHRASES)


def is_invalid_credential() -> Column:
    """Match failed logins that report a wrong password or an unknown user."""
    return has_type("auth") & contains_any_keyword(
        "message", INVALID_CREDENTIAL_PHRASES
    )


def is_accepted_login() -> Column:
    """Match successful remote logins."""
    return has_type("auth") & F.col("message").startswith("Accepted ")


def is_service_change() -> Column:
    """Match service starts, stops, restarts and failed starts."""
    return has_type("service") & contains_any_keyword(
        "message", SERVICE_CHANGE_KEYWORDS
    )


def is_failed_start() -> Column:
    """Match events where a service failed to start."""
    return has_type("service") & contains_any_keyword("message", ["failed to start"])


def is_service_down() -> Column:
    """Match events where a service stopped or failed to start."""
    return has_type("service") & contains_any_keyword(
        "message", ["stopped", "failed to start"]
    )


def is_service_state_event() -> Column:
    """Match events that set a service's state to up or down; down takes precedence."""
    return has_type("service") & contains_any_keyword(
        "message", ["started", "stopped", "failed to start"]
    )


def extract_service_unit() -> Column:
    """Extract the first message token ending in ``.service``, falling back to the process name."""
    return F.coalesce(
        F.regexp_substr("message", F.lit(_SERVICE_UNIT_PATTERN)), "process"
    ).alias("unit")


def message_shape() -> Column:
    """Build a message template by masking every token that contains a digit or a slash."""
    return F.regexp_replace("message", _VARIABLE_TOKEN_PATTERN, WILDCARD).alias("shape")

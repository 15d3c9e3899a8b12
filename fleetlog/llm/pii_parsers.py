"""Parsers that expand an anchor match into a PII span and validate it.

Each parser takes the ASCII-lowercased text, the anchor's range, and ``floor``, the offset up to
which its previous match consumed the text. It returns a ``Match``, or None if the text does not
have the expected format. A match that fails validation still consumes its text.
"""

import ipaddress
from string import ascii_lowercase, digits
from typing import NamedTuple

_ALPHANUMERIC = ascii_lowercase + digits
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC + "._%+-"
_TOKEN_CHARS = _ALPHANUMERIC + "_+/=-"
# Words allowed between a keyword and its number, as in "account no. 12345678".
_FILLER_WORDS = ("number", "no.", "no", "nr.", "is")


class Match(NamedTuple):
    """A range of code points, and whether it passed validation."""

    start: int
    end: int
    valid: bool = True


def email(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an email address: a local part, an at-sign, and two or more domain labels."""
    return _parse_email_address(text, start, end, floor, (".",))


def spelled_email(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an obfuscated email address, such as ``ann [at] example [dot] org``."""
    space_before = text[start - 1 : start] == " "
    space_after = text[end : end + 1] == " "
    separators = (" [dot] ", " (dot) ", "[dot]", "(dot)", ".")
    return _parse_email_address(
        text, start - space_before, end + space_after, floor, separators
    )


def ip(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an IPv4 address: four octets, none above 255. The anchor is the first octet's end."""
    span_start = _skip_backward(text, start, digits, floor)
    span_end, n_octets = _joined(text, span_start, digits, (".",), most=4)
    if n_octets < 4:
        return None
    return Match(
        span_start,
        span_end,
        all(float(octet) <= 255 for octet in text[span_start:span_end].split(".")),
    )


def ipv6(text: str, start: int, end: int, floor: int) -> Match:
    """Parse an IPv6 address with three or more hexadecimal groups, anchored at a colon."""
    charset = digits + "abcdef:"
    span_start = _skip_backward(text, start, charset, floor)
    span_end = _skip_forward(text, end, charset)
    is_delimited = not (
        text[span_start - 1 : span_start].isalnum()
        or text[span_end : span_end + 1].isalnum()
    )
    if not is_delimited or sum(map(bool, text[span_start:span_end].split(":"))) < 3:
        return Match(span_start, span_end, False)
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return Match(span_start, span_end, False)
    return Match(span_start, span_end)


def card(text: str, start: int, end: int, floor: int) -> Match:
    """Parse a Luhn-valid card number: 12 to 19 digits, with optional single spaces or hyphens."""
    span_end, _ = _joined(text, start, digits, (" ", "-"))
    number = _extract_digits(text[start:span_end])
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in number[-2::-2])
    return Match(
        start,
        span_end,
        12 <= len(number) <= 19 and (sum(number[::-2]) + doubled_sum) % 10 == 0,
    )


def phone(text: str, start: int, end: int, floor: int) -> Match:
    """Parse an international phone number: a plus sign and 9 to 15 digits, punctuation allowed."""
    span_end = _find_last_digit_end(text, end)
    return Match(start, span_end, 9 <= len(_extract_digits(text[start:span_end])) <= 15)


def local_phone(text: str, start: int, end: int, floor: int) -> Match:
    """Parse a phone number of 7 to 15 digits with no country code, after a keyword like ``tel:``."""
    span_start = _find_value_start(text, end)
    span_end = _find_last_digit_end(text, span_start)
    return Match(
        span_start, span_end, 7 <= len(_extract_digits(text[span_start:span_end])) <= 15
    )


def street(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse a house number and a name of up to three words, before a suffix such as ``street``."""
    position = start
    for _ in range(0 if text[end : end + 1].isalnum() else 3):
        word_start = _skip_backward(text, position, ascii_lowercase, floor)
        if word_start == position or text[word_start - 1 : word_start] != " ":
            break
        position = word_start - 1
        number_start = _skip_backward(text, position, digits, floor)
        if number_start < position:
            return Match(number_start, end, position - number_start <= 5)
    return None


def login(text: str, start: int, end: int, floor: int) -> Match:
    """Parse the username and password between a URL's scheme and its host."""
    span_end = _skip_forward(text, end, _EMAIL_LOCAL_CHARS + "~!$&'()*,;=:")
    return Match(end, span_end, span_end > end and text.startswith("@", span_end))


def iban(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse an IBAN, compact or space-separated, with a valid mod-97 checksum."""
    span_start = position = _find_value_start(text, end)
    number = ""
    while (
        group_end := _skip_forward(text, position, _ALPHANUMERIC)
    ) > position and len(number) + group_end - position <= 34:
        number += text[position:group_end]
        rotated = "".join(str(int(char, 36)) for char in number[4:] + number[:4])
        has_valid_format = (
            len(number) >= 15 and number[:2].isalpha() and number[2:4].isdigit()
        )
        if has_valid_format and int(rotated) % 97 == 1:
            return Match(span_start, group_end)
        position = group_end + text.startswith(" ", group_end)
    return None


def account(text: str, start: int, end: int, floor: int) -> Match:
    """Parse an account number after its keyword: an optional letter prefix and 6 to 20 digits."""
    span_start = _find_value_start(text, end)
    span_end, _ = _joined(
        text, _skip_forward(text, span_start, ascii_lowercase), digits, (" ", "-")
    )
    return Match(
        span_start, span_end, 6 <= len(_extract_digits(text[span_start:span_end])) <= 20
    )


def secret(text: str, start: int, end: int, floor: int) -> Match | None:
    """Parse the value of a key such as ``password``, rejecting short values and unquoted words."""
    operator_pos = _skip_forward(text, end, "\"' ")
    if not text.startswith(("=", ":"), operator_pos):
        return None
    value_start = _skip_forward(text, operator_pos + 1, "\"' ")
    value_end = _skip_forward(text, value_start, _TOKEN_CHARS + "!#$%&*.?@^~")
    is_quoted = text[value_start - 1] in "\"'"
    value = (
        text[value_start:value_end]
        if is_quoted
        else text[value_start:value_end].rstrip(".!?")
    )
    return Match(
        value_start,
        value_start + len(value),
        len(value) >= 6 and (is_quoted or not value.isalpha()),
    )


def access_key(text: str, start: int, end: int, floor: int) -> Match:
    """Parse an access key: a known prefix followed by 16 or more characters, not all letters."""
    span_end = _skip_forward(text, end, _TOKEN_CHARS)
    return Match(
        start, span_end, span_end - end >= 16 and not text[end:span_end].isalpha()
    )


def _parse_email_address(
    text: str, start: int, end: int, floor: int, separators: tuple[str, ...]
) -> Match | None:
    span_start = _skip_backward(text, start, _EMAIL_LOCAL_CHARS, floor)
    span_end, n_labels = _joined(text, end, _ALPHANUMERIC + "-", separators)
    return Match(span_start, span_end) if span_start < start and n_labels > 1 else None


def _skip_forward(text: str, position: int, charset: str) -> int:
    while position < len(text) and text[position] in charset:
        position += 1
    return position


def _skip_backward(text: str, position: int, charset: str, floor: int) -> int:
    while position > floor and text[position - 1] in charset:
        position -= 1
    return position


def _joined(
    text: str,
    position: int,
    charset: str,
    separators: tuple[str, ...],
    most: int | None = None,
) -> tuple[int, int]:
    """Scan runs of ``charset`` delimited by single separators; return the end offset and count."""
    end, n_runs = position, 0
    while (
        n_runs != most
        and (run_end := _skip_forward(text, position, charset)) > position
    ):
        end, n_runs = run_end, n_runs + 1
        position = run_end + next(
            (len(sep) for sep in separators if text.startswith(sep, run_end)), 0
        )
    return end, n_runs


def _find_last_digit_end(text: str, position: int) -> int:
    """Return the offset just past the last digit of the phone number starting at ``position``."""
    return _skip_backward(
        text, _skip_forward(text, position, digits + " ().-"), " ().-", position
    )


def _find_value_start(text: str, position: int) -> int:
    position = _skip_forward(text, position, " ")
    position += next(
        (len(word) for word in _FILLER_WORDS if text.startswith(word, position)), 0
    )
    return _skip_forward(text, position, " :#=.")


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in digits]

"""HTML fragments as string expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def escaped(text: Column) -> Column:
    """HTML-escape ``text``, rendering null as a dash. Logs can contain untrusted markup."""
    for character, entity in _ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return F.coalesce(text, F.lit("&ndash;"))


def table(headers: Column, rows: Column) -> Column:
    """Render an HTML table from arrays of headers and rows; each row is an array of raw strings."""

    def render_row(cells: Column, tag: str) -> Column:
        cells_html = F.array_join(F.transform(cells, escaped), f"</{tag}><{tag}>")
        return F.concat(F.lit(f"<tr><{tag}>"), cells_html, F.lit(f"</{tag}></tr>\n"))

    body = F.array_join(F.transform(rows, lambda cells: render_row(cells, "td")), "")
    return F.format_string("<table>\n%s%s</table>", render_row(headers, "th"), body)

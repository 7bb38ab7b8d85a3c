"""Extract the visible text of web pages, preserving layout."""

from pyspark.sql import DataFrame

from shelfcast.llm import html_layout, html_tree
from shelfcast.llm.columns import text_or_empty, with_struct_fields
from shelfcast.llm.workers import make_scalar_udf


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Add ``title`` (null if absent) and visible ``text`` columns extracted from ``html``.

    Block elements get their own lines, with a blank line around paragraphs, headings, lists and
    tables. List items get bullets or numbers, table cells are aligned in columns, and preformatted
    text keeps its whitespace. Only content a browser would not display is omitted: scripts, styles,
    templates, comments, closed dialogs and details, and anything hidden by the ``hidden`` attribute
    or an inline style. Style sheets are not applied, and navigation boilerplate is not removed.

    Any string is accepted, including very long, deeply nested or malformed HTML. Null or empty HTML
    produces empty text. Rows are processed independently, so there is no shuffle, duplicates are
    preserved and empty input returns an empty DataFrame. Existing ``title`` and ``text`` columns
    are replaced; all other columns are preserved.
    """
    extract_udf = make_scalar_udf(
        pages_df.sparkSession, extract_page_text, "struct<title: string, text: string>"
    )
    return with_struct_fields(pages_df, extract_udf(text_or_empty("html")))


def extract_page_text(markup: str) -> tuple[str | None, str]:
    """Return the title and visible text of a single page."""
    markup = markup.removeprefix("\N{BYTE ORDER MARK}").replace("\0", "")
    root, title = html_tree.parse(markup.replace("\r\n", "\n").replace("\r", "\n"))
    return title, html_layout.render(root)

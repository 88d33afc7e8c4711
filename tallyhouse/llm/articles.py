"""Article extraction from web pages using per-host wrapper induction.

The wrapper identifies the site's template text, the variable text in its slots, and lists of repeated
records such as reader comments. The article is the highest-scoring group of slots outside those lists.
Semantic markup (tags and element names) takes precedence where present.

Each host's pages are hash-partitioned into cohorts of bounded size, and each cohort infers a wrapper from
all its pages. This handles skewed hosts and guarantees that every page matches the wrapper applied to it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.llm.frames import to_utf8_bytes
from tallyhouse.llm.markup import (
    ADVERT_WORDS,
    HEADING_TAGS,
    PROSE_TAGS,
    TABLE_TAGS,
    TEXT_TAG,
    Element,
    read_page,
)
from tallyhouse.llm.wrappers import infer_wrapper
from tallyhouse.operators.joins import broadcast_if_small

# Target cohort size. A cohort has fewer pages if their total size would exceed COHORT_BYTES.
PAGES_PER_COHORT = 64
COHORT_BYTES = 4 << 20

# Tags, and words in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    dialog discussion footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    recommended related replies reply share sharing sidebar signup social subscribe tags toolbar
    widget""".split()
)

# Minimum fraction of pages, or of a slot's values, at which recurring text counts as template.
TEMPLATE_PAGE_RATIO = 0.8

# Minimum fraction of link characters at which an element counts as navigation.
LINK_DENSITY_THRESHOLD = 0.6

# Score multipliers for text right after the headline, and divisors for record and template text.
HEADLINE_BONUS = {"h1": 6, "h2": 3}
RECORD_DISCOUNT = 8
TEMPLATE_DISCOUNT = 50

# Maximum length of the byline (author name or date) that starts a reader comment.
MAX_BYLINE_CHARS = 60

_CONTENT_TAGS = PROSE_TAGS | TABLE_TAGS

# The ancestors of a text run, starting at the root.
Path = tuple[Element, ...]


def extract_articles(pages: DataFrame) -> DataFrame:
    """Extract the article from each row's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    a single newline. A line break also ends a block. Null or empty pages and pages with no article yield
    empty text; long pages are not truncated. URLs without a host are grouped as one host. Null ids and
    duplicate rows are preserved, empty input yields empty output, and other columns are ignored.
    """
    host = F.regexp_extract(
        F.lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)", 1
    )
    pages = pages.select(
        "page_id",
        "url",
        F.xxhash64(host).alias("host"),
        to_utf8_bytes("html").alias("html"),
    )
    padded_size = F.greatest(
        F.length("html").cast("bigint"), F.lit(COHORT_BYTES // PAGES_PER_COHORT)
    )
    hosts_df = pages.groupBy("host").agg(
        F.ceil(F.sum(padded_size) / COHORT_BYTES).alias("cohorts")
    )
    salt = F.pmod(F.xxhash64("page_id", "url", "html"), "cohorts")
    cohorts_df = (
        pages.join(broadcast_if_small(hosts_df.filter("cohorts > 1")), "host", "left")
        .select(F.xxhash64("host", salt).alias("cohort"), "page_id", "url", "html")
        .repartition("cohort")
        .sortWithinPartitions("cohort", F.xxhash64("html"))
    )
    schema = StructType(
        [*cohorts_df.schema.fields[1:3], StructField("text", StringType())]
    )
    articles_df = cohorts_df.mapInArrow(_extract_articles_by_cohort, schema)
    return articles_df.withColumn("n_chars", F.length("text").cast("bigint"))


def _extract_articles_by_cohort(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_cohort_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            start = 0
            for cohort, rows in groupby(batch["cohort"].to_pylist()):
                size = len(list(rows))
                yield cohort, batch.slice(start, size)
                start += size

    def extract_batch(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(buffer)
        html_docs = rows["html"].to_pylist()
        distinct = list(dict.fromkeys(html_docs))
        text_by_html = dict(
            zip(
                distinct,
                extract_site_articles(
                    [html.decode(errors="replace") for html in distinct]
                ),
            )
        )
        return rows.select(["page_id", "url"]).append_column(
            "text", pa.array(map(text_by_html.get, html_docs), pa.string())
        )

    for _, cohort_slices in groupby(iter_cohort_slices(), lambda item: item[0]):
        buffer = []
        for _, rows in cohort_slices:
            # Flush oversized cohorts. They only arise from many duplicate rows, which hashing cannot split.
            if sum(batch.nbytes for batch in buffer) > 4 * COHORT_BYTES:
                yield extract_batch(buffer)
                buffer = []
            buffer.append(rows)
        yield extract_batch(buffer)


def extract_site_articles(html_docs: Sequence[str]) -> list[str]:
    """Return the article text of each HTML page, given pages from a single site."""
    pages = [read_page(html) for html in html_docs]
    story_by_run = _map_runs_to_stories(pages)
    story_count = len(set(story_by_run.values()))

    template_runs = set()
    records = set()
    patterns = {}
    for pattern, is_repeated in infer_wrapper(pages).walk():
        patterns.update(dict.fromkeys(pattern.matched, pattern))
        if pattern.tag == TEXT_TAG:
            template_runs.update(
                _find_template_runs(pattern.matched, story_by_run, story_count)
            )
        elif (
            is_repeated
            and pattern.tag in ("article", "div", "section")
            or pattern.tag == "li"
        ):
            if 2 * sum(map(_is_reader_comment, pattern.matched)) > len(pattern.matched):
                records.update(pattern.matched)
    views = [_Page(page, template_runs, records) for page in pages]

    # A wrapper pattern that scores highest on most pages is preferred even where the article is short.
    top_counts = Counter(
        patterns[container]
        for view in views
        for container, _ in view.box_scores.most_common(1)
    )
    page_counts = Counter(
        pattern
        for view in views
        for pattern in {patterns[container] for container in view.box_scores}
    )
    top_patterns = [
        pattern
        for pattern, count in top_counts.items()
        if count > max(1, page_counts[pattern] / 2)
    ]
    preferred_containers = {
        container for pattern in top_patterns for container in pattern.matched
    }
    return [
        "\n".join(run.text for run in view.article(preferred_containers))
        for view in views
    ]


class _Page:
    """A parsed page, annotated with the template runs and repeated records found by its wrapper."""

    def __init__(
        self, root: Element, template_runs: set[Element], records: set[Element]
    ):
        self._records = records
        paths = dict(_iter_content_runs(root, (root,)))
        self._paths = {
            run: path for run, path in paths.items() if _path_has_tag(path, "main")
        } or paths
        self._weights = {
            run: (run.chars - run.link_chars) * (run not in template_runs)
            for run in self._paths
        }
        self._varying = {
            element
            for run, path in paths.items()
            if run not in template_runs
            for element in path
        }
        heading_runs = [
            run for run, path in self._paths.items() if path[-1].tag in HEADLINE_BONUS
        ]
        self._headline = min(
            (run for run in heading_runs if run not in template_runs),
            key=lambda run: (
                paths[run][-1].tag,
                not _path_has_tag(paths[run], "article"),
            ),
            default=None,
        )
        self._box_paths: dict[Element, Path] = {}
        self.box_scores = self._score_boxes()

    def article(self, preferred_containers: set[Element]) -> Iterator[Element]:
        """Yield the text runs that make up the article."""
        parts = self._marked_parts() or self._richest_parts(preferred_containers)
        for run, path in self._paths.items():
            subpath = next(
                (
                    path[depth + 1 :]
                    for depth, ancestor in enumerate(path)
                    if ancestor in parts
                ),
                None,
            )
            if run in parts or subpath is not None and not self._is_inserted(subpath):
                yield run

    def _marked_parts(self) -> set[Element]:
        """Select the ``article`` element with the headline, or else the most text, unless it is a teaser."""
        scores: Counter = Counter()
        for run, path in self._paths.items():
            if article := next(
                (element for element in path if element.tag == "article"), None
            ):
                scores[article] += run.chars - run.link_chars
        headline_articles = set(self._paths.get(self._headline, ())) & set(scores)
        best = max(headline_articles or scores, key=scores.get, default=None)
        multiplier = (
            RECORD_DISCOUNT
            if len(scores) == 1 and self._records.isdisjoint(scores)
            else 1
        )
        is_teaser = not headline_articles and multiplier * scores[best] < sum(
            self._weights.values()
        )
        return {best} if best and not is_teaser else set()

    def _score_boxes(self) -> Counter:
        """Score each container by the amount of slot text in its own paragraphs."""
        scores: Counter = Counter()
        lead_container, follows_headline = None, False
        for run, path in self._paths.items():
            container_path = _get_container_path(path)
            container = container_path[-1]
            weight = self._weights[run]
            self._box_paths[container] = container_path
            discount = 1 if self._records.isdisjoint(path) else RECORD_DISCOUNT
            scores[container] += (
                weight or (run.chars - run.link_chars) / TEMPLATE_DISCOUNT
            ) / discount
            if (
                follows_headline
                and weight
                and (weight > MAX_BYLINE_CHARS or path[-1].tag == "p")
            ):
                lead_container = container
                follows_headline = False
            follows_headline |= run is self._headline
        if lead_container:
            scores[lead_container] *= HEADLINE_BONUS[
                self._paths[self._headline][-1].tag
            ]
        return +scores

    def _richest_parts(self, preferred_containers: set[Element]) -> set[Element]:
        """Select the preferred or else top-scoring container, plus its sibling sections and lead-in."""
        best = max(
            self.box_scores,
            key=lambda elem: (elem in preferred_containers, self.box_scores[elem]),
            default=None,
        )
        if best is None:
            return set()
        return {
            best,
            *self._sections(self._box_paths[best]),
            *self._under_headline(self._box_paths[best]),
        }

    def _sections(self, container_path: Path) -> Iterator[Element]:
        """Yield the sibling sections that have the same tag and name as the container."""
        container = container_path[-1]
        for sibling in container_path[-2].children if len(container_path) > 1 else ():
            if (sibling.tag, sibling.name) == (
                container.tag,
                container.name,
            ) and self._has_slot_text(sibling):
                if (
                    container.name
                    or container.tag == "section"
                    or sibling.children[0].tag == "h2"
                ):
                    yield sibling

    def _under_headline(self, container_path: Path) -> Iterator[Element]:
        """Yield the headline and the paragraphs after it, if the headline is near the container in the DOM."""
        headline_path = self._paths.get(self._headline, container_path)
        common_depth = sum(
            left is right for left, right in zip(headline_path, container_path)
        )
        if (
            not 0 < len(container_path) - common_depth <= 2
            or not 0 < len(headline_path) - common_depth <= 2
        ):
            return
        yield headline_path[-1]
        siblings = container_path[common_depth - 1].children
        end = (
            siblings.index(container_path[common_depth])
            if common_depth == 1
            else len(siblings)
        )
        for sibling in siblings[siblings.index(headline_path[common_depth]) + 1 : end]:
            if sibling.tag in PROSE_TAGS or all(
                child.tag == "p" for child in sibling.children
            ):
                if self._has_slot_text(sibling):
                    yield sibling

    def _has_slot_text(self, element: Element) -> bool:
        weight = sum(self._weights.get(run, 0) for run in element.runs())
        return 2 * weight > element.chars and self._records.isdisjoint(
            [element, *element.children]
        )

    def _is_inserted(self, subpath: Path) -> bool:
        """Check whether text inside the article is boilerplate: a comment, link list or static notice."""
        embedded = [
            element
            for element in subpath
            if element.name or element.tag not in _CONTENT_TAGS
        ]
        if subpath and subpath[-1].tag == "h1":
            return False
        if any(
            _is_link_list(element)
            for element in subpath
            if element in embedded or element.tag == "ul"
        ):
            return True
        if not embedded:
            return False
        return embedded[-1] not in self._varying or not self._records.isdisjoint(
            embedded
        )


def _map_runs_to_stories(pages: list[Element]) -> dict[Element, str]:
    """Map each text run to its page's story key: the page's longest text that is not common across pages.

    Duplicate pages share a story key, which keeps their article from being classified as template.
    """
    runs_per_page = [page.runs() for page in pages]
    story_by_run = {}
    doc_freq = Counter(
        text for runs in runs_per_page for text in {run.text for run in runs}
    )
    for page, runs in zip(pages, runs_per_page):
        content_texts = [
            run.text
            for run in runs
            if doc_freq[run.text] <= TEMPLATE_PAGE_RATIO * len(pages)
        ]
        has_content = sum(map(len, content_texts)) > page.chars / 10
        story_by_run.update(
            dict.fromkeys(runs, max(content_texts, key=len) if has_content else "")
        )
    return story_by_run


def _find_template_runs(
    runs: list[Element], story_by_run: dict[Element, str], story_count: int
) -> list[Element]:
    """Return a slot's template runs: texts from a small recurring set, or present on nearly all pages."""
    stories_by_text = defaultdict(set)
    for run in runs:
        stories_by_text[run.text].add(story_by_run[run])
    recurring = [run for run in runs if len(stories_by_text[run.text]) > 1]
    if len(recurring) >= TEMPLATE_PAGE_RATIO * len(runs):
        return recurring
    return [
        run
        for run in recurring
        if len(stories_by_text[run.text]) >= max(3, TEMPLATE_PAGE_RATIO * story_count)
    ]


def _iter_content_runs(element: Element, path: Path) -> Iterator[tuple[Element, Path]]:
    """Yield each text run with its path, skipping elements marked as boilerplate."""
    for child in element.children:
        if child.tag == TEXT_TAG:
            yield child, path
        elif not _is_boilerplate(child, path):
            yield from _iter_content_runs(child, (*path, child))


def _is_boilerplate(element: Element, path: Path) -> bool:
    is_content_header = element.tag == "header" and _path_has_tag(
        path, "article", "main", "section"
    )
    is_marked_by_tag = element.tag in BOILERPLATE_TAGS and not is_content_header
    if not is_marked_by_tag and (
        BOILERPLATE_WORDS.isdisjoint(element.name_words) or _is_heading_anchor(element)
    ):
        return False
    # Some sites wrap the whole page in a form, or in a container with a name like "sidebar-layout".
    may_wrap_page = not is_marked_by_tag or element.tag == "form"
    return not (
        may_wrap_page
        and _contains_tag(element, "h1", "main")
        and _contains_tag(element, "p")
    )


def _is_heading_anchor(element: Element) -> bool:
    """Check whether a heading's name, such as "related-work", is just a slug of its multi-word text."""
    if element.tag not in HEADING_TAGS or len(element.name_words) < 2:
        return False
    title = " ".join(run.text for run in element.runs()).lower()
    return element.name_words - {""} == set(re.findall("[a-z]+", title))


def _contains_tag(element: Element, *tags: str) -> bool:
    return element.tag in tags or any(
        _contains_tag(child, *tags) for child in element.children
    )


def _path_has_tag(path: Path, *tags: str) -> bool:
    return any(element.tag in tags for element in path)


def _get_container_path(path: Path) -> Path:
    """Return the path to the container of a run's paragraph.

    Sibling ``div`` elements with the same name and a single run each also count as paragraphs.
    """
    parent = path[-1]
    if parent.tag == "div" and len(parent.children) == 1:
        similar_divs = [
            node
            for node in path[-2].children[:8]
            if (node.tag, node.name) == ("div", parent.name)
        ]
        if sum(div.children[0].tag == TEXT_TAG for div in similar_divs) > 1:
            path = path[:-1]
    while path[-1].tag in PROSE_TAGS:
        path = path[:-1]
    return path


def _is_reader_comment(element: Element) -> bool:
    """Check whether an element looks like a reader comment: a short non-heading byline followed by text."""
    if len(element.children) < 2:
        return False
    first, second = element.children[:2]
    has_distinct_markup = (first.tag, first.name) != (
        second.tag,
        second.name,
    ) or first.link_chars > 0
    return (
        first.chars <= MAX_BYLINE_CHARS
        and first.tag not in ("h1", "h2", "h3")
        and has_distinct_markup
    )


def _is_link_list(element: Element) -> bool:
    return element.link_chars >= LINK_DENSITY_THRESHOLD * element.chars

"""Shallow text features for boilerplate detection: word counts and link densities of each block and its neighbours.

The adjacent-block features follow Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text
features" (2010). They cannot distinguish a long comment from the article, so the same statistics are also
computed over wider contexts:

- A *run* is a group of sibling blocks within one element.
- The *body* is the run with the most non-link words, with extra weight for runs just after a headline. It is
  extended with lead-in text and with text in other containers of the same kind.
- The *core* is that headline plus the long blocks of the body.
- A block's *branch* is its largest ancestor that does not contain the body's element. Its *surroundings* are
  the content of the branch's parent, excluding the body's element.

An element's tag, classes, id and role are only hints, and are ignored if the element wraps the body.
"""

import math
import re
from collections import defaultdict
from itertools import accumulate, compress, count
from typing import NamedTuple

from caregauge.llm.html_blocks import HEADING_TAGS, TEXT_TAGS, Element, Page

_FURNITURE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_CONTENT_TAGS = {"article", "main"}
# Keywords in classes, ids and roles that indicate boilerplate, main content and plain layout, respectively.
_BOILERPLATE_WORD_PATTERN = re.compile(
    "ads?|advert.*|alert|banner|breadcrumbs?|byline|comentarios?|comment(s|aires?|list)?|complementary|consent|"
    "contentinfo|cookies?|copyright|disclaimer|disqus|foot(er)?|gdpr|header|kommentare?|masthead|menu|modal|"
    "nav(bar|igation)?|newsletter|notice|popup|promo|related|repl(y|ies)|respond|shar(e|ing)|sidebar|signup|"
    "sponsor(ed)?|subscribe|topbar|werbung|widget"
)
_CONTENT_WORD_PATTERN = re.compile("article|content|entry|main|post|story")
_LAYOUT_WORD_PATTERN = re.compile(
    "area|bar|block|body|bottom|box|container|inline|inner|item|left|list|page|reader|right|section|site|slot|text|"
    "top|user|wrap(per)?"
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CONTENT = -1
_NO_HINT = 0
_MAYBE_FURNITURE = 1
_FURNITURE = 2
_HEADLINE_CUES = {"h1": 3.0, "h2": 1.0, "h3": 0.3}
_TITLE_CUE = 3.0
# A headline's score decays over this many words, and faster over links because a site name is followed by its menu.
_CUE_REACH, _LINKED_WORD_DISTANCE = 80, 7
_HINT_WEIGHTS = {_NO_HINT: 1.0, _MAYBE_FURNITURE: 0.8, _FURNITURE: 0.15, _CONTENT: 1.5}
_LONG_BLOCK_WORDS = 20


class BlockFeatures(NamedTuple):
    """The features of one block. Fields from ``is_headline`` onward describe markup rather than words and links.

    Word counts are capped at the long-block threshold and densities are rounded to one decimal place, since a
    classifier would overfit finer values on a small training set.
    """

    link_density: float
    n_words: int
    previous_link_density: float
    previous_n_words: int
    next_link_density: float
    next_n_words: int
    branch_link_density: float
    link_density_towards_core: float
    in_body: bool
    core_precedes: bool
    body_follows: bool
    surrounding_n_words: int
    is_headline: bool
    is_heading: bool
    is_paragraph: bool
    is_running_text: bool
    branch_has_heading: bool
    branch_has_several_runs: bool
    hint: int


def block_features(page: Page) -> list[BlockFeatures]:
    """Compute the features of each block, in time linear in the number of elements regardless of nesting depth."""
    if not page.blocks:
        return []
    outline = _PageOutline(page)
    body_element, in_body, headline = outline.find_body()
    contexts = outline.places(body_element, titled=headline is not None)
    shallow_features = [
        (round(block.link_density, 1), min(block.n_words, _LONG_BLOCK_WORDS))
        for block in page.blocks
    ]
    body_words = [
        n * (is_body and tag not in HEADING_TAGS)
        for n, is_body, tag in zip(outline.prose, in_body, outline.tags)
    ]
    min_core_words = min(max(*body_words, 1), _LONG_BLOCK_WORDS)
    last_body_idx = max(compress(count(), body_words), default=0)
    in_core = [
        idx == headline or n_words >= min_core_words
        for idx, n_words in enumerate(body_words)
    ]
    since_core = _max_link_density_since_core(in_core, shallow_features)
    until_core = _max_link_density_since_core(in_core[::-1], shallow_features[::-1])[
        ::-1
    ]
    cum_run_starts = list(
        accumulate(
            (outline.runs[run][0] == idx for idx, run in enumerate(outline.run_of)),
            initial=0,
        )
    )
    padded = [(0.0, 0), *shallow_features, (0.0, 0)]

    def build_features(idx: int) -> BlockFeatures:
        branch, n_surrounding, hint = contexts[page.blocks[idx].element]
        start, end = (branch.first, branch.end) if branch else (idx, idx + 1)
        branch_words = outline.words_before[end] - outline.words_before[start]
        return BlockFeatures(
            *shallow_features[idx],
            *padded[idx],
            *padded[idx + 2],
            branch_link_density=round(
                1 - outline.prose_between(start, end) / branch_words, 1
            ),
            link_density_towards_core=min(since_core[idx], until_core[idx], 1.0),
            in_body=in_body[idx],
            core_precedes=since_core[idx] < math.inf,
            body_follows=idx < last_body_idx,
            surrounding_n_words=min(n_surrounding, _LONG_BLOCK_WORDS),
            is_headline=idx == headline,
            is_heading=outline.tags[idx] in HEADING_TAGS,
            is_paragraph=outline.tags[idx] == "p",
            is_running_text=outline.tags[idx] in TEXT_TAGS,
            branch_has_heading=outline.tags[start] in HEADING_TAGS,
            branch_has_several_runs=cum_run_starts[end] > cum_run_starts[start + 1],
            hint=hint,
        )

    return list(map(build_features, range(len(page.blocks))))


def _max_link_density_since_core(
    in_core: list[bool], shallow_features: list[tuple[float, int]]
) -> list[float]:
    """Return the maximum link density between each block and the previous core block, or infinity if there is none."""
    max_densities, running_max = [], math.inf
    for is_core, (link_density, _) in zip(in_core, shallow_features):
        max_densities.append(0.0 if is_core else running_max)
        running_max = 0.0 if is_core else max(running_max, link_density)
    return max_densities


def _get_markup_hint(element: Element) -> int:
    """Classify an element by tag and names. A partial match such as ``cookie-dough`` is only possible boilerplate."""
    if element.tag in _FURNITURE_TAGS:
        return _FURNITURE
    hints = [_CONTENT] if element.tag in _CONTENT_TAGS else []
    for name in element.names.split():
        words = [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
        keywords = [
            word
            for word in words
            if not (
                _LAYOUT_WORD_PATTERN.fullmatch(word)
                or _CONTENT_WORD_PATTERN.fullmatch(word)
            )
        ]
        if any(
            boilerplate_matches := list(
                map(_BOILERPLATE_WORD_PATTERN.fullmatch, keywords)
            )
        ):
            hints.append(_FURNITURE if all(boilerplate_matches) else _MAYBE_FURNITURE)
        elif any(map(_CONTENT_WORD_PATTERN.fullmatch, words)):
            hints.append(_CONTENT)
    return max(hints, default=_NO_HINT)


class _PageOutline:
    """A page's runs and cumulative word counts. A run is keyed by its element and its blocks' container depth."""

    def __init__(self, page: Page):
        self.page = page
        self.hints = list(map(_get_markup_hint, page.elements))
        self.tags = [page.elements[block.element].tag for block in page.blocks]
        self.prose = [
            round(block.n_words * (1 - block.link_density)) for block in page.blocks
        ]
        self.words_before = list(
            accumulate((block.n_words for block in page.blocks), initial=0)
        )
        self._prose_before = list(accumulate(self.prose, initial=0))
        run_keys, containers = [(0, 0)], [0]
        for element_idx, element in enumerate(page.elements[1:], 1):
            (run_element, depth), is_container = (
                run_keys[element.parent],
                element.tag not in TEXT_TAGS,
            )
            starts_run = (
                is_container or element.tag == "td"
            ) and element.end - element.first > 1
            run_keys.append(
                (element_idx, 0)
                if starts_run or element.tag in _CONTENT_TAGS
                else (run_element, depth + is_container)
            )
            containers.append(
                element_idx if is_container else containers[element.parent]
            )
        self._boxes = [
            page.elements[containers[block.element]] for block in page.blocks
        ]
        self.run_of = [run_keys[block.element] for block in page.blocks]
        self.runs = defaultdict(list)
        for idx, run in enumerate(self.run_of):
            self.runs[run].append(idx)

    def prose_between(self, start: int, end: int) -> int:
        """Count the non-link words in a range of blocks."""
        return self._prose_before[end] - self._prose_before[start]

    def find_body(self) -> tuple[int, list[bool], int | None]:
        """Return the index of the body's element, a mask of the body's blocks, and its headline's index, if any."""
        run, start_idx, headline = self._heaviest_run()
        elements = self.page.elements
        container = self._boxes[start_idx]
        body_element = run[0]
        body_runs = {run}
        lead_idx = (
            max(elements[body_element].first - 1, 0) if headline is None else headline
        )
        if elements[self.run_of[lead_idx][0]].holds(start_idx) and (
            headline is not None or self._is_prose(lead_idx)
        ):
            body_runs.add(self.run_of[lead_idx])
        if headline is None:
            is_split = bool(container.classes) or container.tag == "section"
        else:
            is_split = (
                container.tag == "section"
                if container.holds(headline)
                else bool(container.classes or container.parent)
            )

        def get_signature(idx: int) -> tuple:
            element = self._boxes[idx]
            return (
                element.parent,
                element.tag,
                element.classes,
                _get_markup_hint(element) == _FURNITURE,
                self.tags[idx] in TEXT_TAGS,
            )

        body_signature = get_signature(start_idx)
        in_body = [
            block_run in body_runs
            or (is_split and get_signature(idx) == body_signature)
            for idx, block_run in enumerate(self.run_of)
        ]
        for idx in compress(count(), in_body):
            while not elements[body_element].holds(idx):
                body_element = elements[body_element].parent
        return body_element, in_body, headline

    def places(
        self, element_idx: int, titled: bool
    ) -> list[tuple[Element | None, int, int]]:
        """Return each element's branch, surrounding word count and markup hint, given the body's element index."""
        elements = self.page.elements
        surrounding_words = {element_idx: 0}
        body_hint = _NO_HINT
        word_counts = [
            self.words_before[element.end] - self.words_before[element.first]
            for element in elements
        ]
        while element_idx:
            parent = elements[element_idx].parent
            body_hint = body_hint or self.hints[element_idx]
            surrounding_words[parent], element_idx = (
                surrounding_words[element_idx]
                + word_counts[parent]
                - word_counts[element_idx],
                parent,
            )
        # Without a headline, a body marked up as boilerplate may just be the only text on an otherwise empty page.
        contexts = []
        body_hint = (
            _MAYBE_FURNITURE if body_hint == _FURNITURE and not titled else _NO_HINT
        )
        for idx, element in enumerate(elements):
            if idx in surrounding_words:
                contexts.append((None, surrounding_words[idx], body_hint))
            else:
                branch, n_surrounding, parent_hint = contexts[element.parent]
                element_hint = (
                    _FURNITURE if element.tag == "article" else self.hints[idx]
                )
                contexts.append(
                    (branch or element, n_surrounding, max(parent_hint, element_hint))
                )
        return contexts

    def _heaviest_run(self) -> tuple[tuple[int, int], int, int | None]:
        """Return the run that scores highest as the body, with the indices of its opening block and headline."""
        headline_scores = list(map(self._cue, range(len(self.tags))))
        damping_factors = self._dampings(headline_scores)
        run_scores = {}

        def get_decayed_score(headline: int, idx: int) -> float:
            n_words = self.words_before[idx] - self.words_before[headline + 1]
            distance = n_words + _LINKED_WORD_DISTANCE * (
                n_words - self.prose_between(headline + 1, idx)
            )
            return (
                headline_scores[headline] * max(1 - distance / _CUE_REACH, 0)
                if headline < idx
                else headline_scores[idx]
            )

        best_headlines = [0]
        for idx in range(1, len(headline_scores)):
            best_headlines.append(
                idx
                if headline_scores[idx] >= get_decayed_score(best_headlines[-1], idx)
                else best_headlines[-1]
            )
        for run, blocks in self.runs.items():
            text_blocks = [
                idx
                for idx in blocks
                if self.prose[idx] and self.tags[idx] not in HEADING_TAGS
            ]
            start_idx = (text_blocks or blocks)[0]
            weighted_words = sum(
                self.prose[idx] * (1 if self.tags[idx] in TEXT_TAGS else 0.25)
                for idx in text_blocks
            )
            headline_score = get_decayed_score(best_headlines[start_idx], start_idx)
            headline = (
                best_headlines[start_idx]
                if headline_score > _HEADLINE_CUES["h3"]
                else None
            )
            damping = damping_factors[self.page.blocks[start_idx].element]
            run_scores[run, start_idx, headline] = (
                math.sqrt(weighted_words or headline_score / 3)
                * (1 + headline_score)
                * damping
            )
        return max(run_scores, key=run_scores.get)

    def _is_prose(self, idx: int) -> bool:
        return (
            self.tags[idx] in TEXT_TAGS
            and self.tags[idx] not in HEADING_TAGS
            and self.page.blocks[idx].link_density < 0.5
        )

    def _cue(self, idx: int) -> float:
        """Score a block as the headline, by its heading level and whether it makes up at least half the page title.

        A heading below ``h1`` that follows prose is treated as a section heading and gets no score for its level.
        """
        text = self.page.blocks[idx].text
        title = self.page.title
        tag = self.tags[idx]
        level_score = (
            _HEADLINE_CUES.get(tag, 0)
            if tag == "h1" or not (idx and self._is_prose(idx - 1))
            else 0
        )
        return level_score + _TITLE_CUE * (
            len(title) <= 2 * len(text) and text in title
        )

    def _dampings(self, headline_scores: list[float]) -> list[float]:
        """Return each element's run score multiplier. Boilerplate around a headline and much text counts as a wrapper."""
        best_score = max(*headline_scores, 1)
        total_words = self._prose_before[-1]
        damping_factors = [1.0]
        n_headlines = list(
            accumulate((score == best_score for score in headline_scores), initial=0)
        )
        for element, hint in zip(self.page.elements[1:], self.hints[1:]):
            contains_headline = (
                n_headlines[element.end] > n_headlines[element.first]
                or not n_headlines[-1]
            )
            is_wrapper = (
                contains_headline
                and 5 * self.prose_between(element.first, element.end) > total_words
            )
            hint_weight = _HINT_WEIGHTS[
                min(hint, _MAYBE_FURNITURE) if is_wrapper else hint
            ]
            damping_factors.append(
                min(
                    damping_factors[element.parent] * hint_weight,
                    _HINT_WEIGHTS[_CONTENT],
                )
            )
        return damping_factors

"""Generate training examples for the block labeller without manual annotation.

Pages that wrap their main content in an HTML landmark are labelled from that markup. To cover the many pages that do
not, sampled text is also rendered into random layouts with menus, adverts and comments, using markup of varying quality.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from realmlake.llm.html_blocks import Block, parse_blocks, encode_path

# Maps each page section to its semantic HTML tags and its common class and id names.
_PAGE_SECTIONS = {
    "article": (
        "article main",
        "article content main post entry story post-content entry-content article-body text",
    ),
    "menu": (
        "nav",
        "menu nav navbar navigation main-menu breadcrumb breadcrumbs pagination pager tags",
    ),
    "header": ("header", "header masthead site-header top topbar banner logo"),
    "footer": ("footer", "footer site-footer foot bottom copyright legal contentinfo"),
    "sidebar": (
        "aside",
        "sidebar side widget rail related related-posts popular recommended complementary",
    ),
    "notice": (
        "dialog",
        "notice cookie cookies cookie-banner consent gdpr alert popup modal disclaimer hidden",
    ),
    "advert": (
        "aside",
        "ad ads advert advertisement ad-slot sponsor sponsored promo share social",
    ),
    "form": ("form", "newsletter subscribe signup search login"),
    "comments": (
        "section",
        "comments comment comment-list replies reply discussion responses",
    ),
}
_GENERIC_CLASS_NAMES = "container wrapper wrap page row col inner box block item section layout body left right".split()

_LANDMARK_MASK = encode_path("article", "main")
_BOILERPLATE_MASK = encode_path(
    *"nav footer aside dialog form".split(),
    *(
        f".{name}"
        for section in ("notice", "advert", "form", "comments")
        for name in _PAGE_SECTIONS[section][1].split()
    ),
    *".sidebar .related .menu .breadcrumb".split(),
)

Example = tuple[list[Block], list[bool]]


def label_by_text(html: str | None, main_text: str) -> Example:
    """Label a block as main content if it matches a block of ``main_text``, which is split on blank lines."""
    blocks = parse_blocks(html)
    main_texts = {" ".join(block.split()) for block in main_text.split("\n\n")}
    return blocks, [block.text in main_texts for block in blocks]


def label_by_landmarks(html: str | None) -> Example:
    """Label a block as main content if it is inside ``<article>`` or ``<main>`` and outside any boilerplate element."""
    blocks = parse_blocks(html)
    return blocks, [
        bool(block.path & _LANDMARK_MASK) and not block.path & _BOILERPLATE_MASK
        for block in blocks
    ]


def generate_synthetic_example(words: Sequence[str], rng: Random) -> Example:
    """Generate a labelled page with a random layout, filled with contiguous samples of ``words``."""
    generator = _SyntheticPageGenerator(words, rng)
    return label_by_text(generator.compose(), "\n\n".join(generator.main_texts))


class _SyntheticPageGenerator:
    def __init__(self, words: Sequence[str], rng: Random):
        self.words = words
        self.random = rng
        self.main_texts = []
        # Probabilities that a section of this page uses a semantic tag and a descriptive class name, respectively.
        self.apt_tags, self.apt_names = rng.choice(
            [(1, 0.3), (1, 1), (0.5, 0.8), (0, 1), (0, 0.7), (0, 0)]
        )

    def compose(self) -> str:
        top = self._some(notice=0.3, header=0.6, menu=0.8, advert=0.4)
        middle = (
            self._some(sidebar=0.2, menu=0.1)
            + self._article()
            + self._some(advert=0.2, comments=0.5, form=0.2)
        )
        bottom = self._some(sidebar=0.5, advert=0.2, footer=0.9, notice=0.2)
        if self._chance(0.05):
            top, middle, bottom = "", self._article(), ""
        elif self._chance(0.4):
            middle = (
                self._element("article", middle)
                if self._chance(0.5)
                else self._plain(middle)
            )
        if self._chance(0.1):
            top = "<table><tr><td>" + top
            middle = "<td>" + middle
            bottom = f"<td>{bottom}</table>"
        page = (
            self._plain(top + middle + bottom)
            if self._chance(0.4)
            else top + middle + bottom
        )
        return f"<html><body>{page}</body></html>" if self._chance(0.9) else page

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _text(self, min_words: int, max_words: int) -> str:
        start = self.random.randrange(len(self.words))
        num_words = round(min_words * (max_words / min_words) ** self.random.random())
        return " ".join(
            self.words[(start + i) % len(self.words)] for i in range(num_words)
        )

    def _line(
        self, tags: str, min_words: int, max_words: int, link_probability: float = 0.0
    ) -> str:
        tag = self.random.choice(tags.split())
        text = escape(self._text(min_words, max_words))
        return (
            f"<{tag}><a>{text}</a></{tag}>"
            if self._chance(link_probability)
            else f"<{tag}>{text}</{tag}>"
        )

    def _links(self, max_words: int) -> str:
        tag = self.random.choice(["li", "li", "span", "div"])
        links = " ".join(
            self._line(tag, 1, max_words, 0.97)
            for _ in range(self.random.randint(2, 7))
        )
        return f"<ul>{links}</ul>" if tag == "li" else f"<div>{links}</div>"

    def _plain(self, inner_html: str) -> str:
        return f'<div class="{self.random.choice(["", *_GENERIC_CLASS_NAMES])}">{inner_html}</div>'

    def _element(self, section: str, inner_html: str) -> str:
        tags, class_names = _PAGE_SECTIONS[section]
        tag = self.random.choice(tags.split()) if self._chance(self.apt_tags) else "div"
        # HTML has no semantic tag for comments, so pages with semantic markup identify them by class name.
        use_descriptive_name = self._chance(self.apt_names) or tag == "section"
        class_name = self.random.choice(
            class_names.split()
            if use_descriptive_name
            else _GENERIC_CLASS_NAMES if self._chance(0.4) else [""]
        )
        omit_wrapper = (
            tag == "div"
            and not class_name
            and section in ("menu", "article")
            and self._chance(0.4)
        )
        return (
            inner_html
            if omit_wrapper
            else f'<{tag} class="{class_name}">{inner_html}</{tag}>'
        )

    def _some(self, **probabilities: float) -> str:
        return "".join(
            self._element(section, self._inside(section))
            for section in probabilities
            if self._chance(probabilities[section])
        )

    def _inside(self, section: str) -> str:
        heading = self._line("h2 h3 h4", 1, 4) if self._chance(0.6) else ""
        paragraph = self._line("p div span", 4, 60, 0.1) if self._chance(0.5) else ""
        if section == "menu":
            return self._links(3)
        if section == "header":
            return (
                self._line("h1 div p", 1, 4, 0.5)
                + self._some(menu=0.5, form=0.1)
                + paragraph
            )
        if section == "footer":
            return (
                (self._links(3) if self._chance(0.4) else "")
                + self._line("p div span small", 3, 30)
                + paragraph
            )
        if section == "sidebar":
            return (
                heading
                + paragraph
                + (self._links(9) if self._chance(0.7) else self._line("p", 8, 80))
            )
        if section == "form":
            return (
                heading
                + paragraph
                + self._line("label", 1, 5)
                + "<input>"
                + self._line("button", 1, 2)
            )
        if section == "comments":
            author_tag = self.random.choice(["", "b", "span", "div", "h4"])
            body_tag = self.random.choice(["p", "p", "div"])
            wrapper_tag = self.random.choice(
                ["div", "div", "li", "article" if self.apt_names == 1 else "div"]
            )
            return heading + "".join(
                f"<{wrapper_tag}>{author_tag and self._line(author_tag, 1, 3, 0.3)}{self._line(body_tag, 4, 120)}</{wrapper_tag}>"
                for _ in range(self.random.randint(1, 5))
            )
        return self._line("p div span", 3, 40, 0.2) + (
            self._line("button a", 1, 2) if self._chance(0.3) else ""
        )

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        self.main_texts.append(self._text(min_words, max_words))
        words = escape(self.main_texts[-1]).split()
        if len(words) > 3 and self._chance(0.2):
            words[1] = f"<a>{words[1]}</a>"
        style_tag = (
            self.random.choice(["b", "i", "em", "strong", "span"])
            if self._chance(0.1)
            else None
        )
        return (
            f"<{tag}><{style_tag}>{' '.join(words)}</{style_tag}></{tag}>"
            if style_tag
            else f"<{tag}>{' '.join(words)}</{tag}>"
        )

    def _article(self) -> str:
        paragraph_tag = self.random.choice(["p"] * 5 + ["div"])
        fragments = []
        for _ in range(round(20 ** self.random.random())):
            fragments.append(
                self._main(paragraph_tag, 20, 200)
                if self._chance(0.7)
                else self._main(paragraph_tag, 1, 20)
            )
            if self._chance(0.25):
                wrapper_tag, tag, count = self.random.choice(
                    [
                        ("ul", "li", 3),
                        ("ol", "li", 2),
                        ("table", "td", 4),
                        ("blockquote", "p", 1),
                        ("section", "p", 2),
                    ]
                    + [
                        ("", tag, 1)
                        for tag in ("h2", "h2", "h3", "pre", "blockquote", "figcaption")
                    ]
                )
                inner_html = "<tr>" * (wrapper_tag == "table") + "".join(
                    self._main(tag, 1, 20) for _ in range(count)
                )
                fragments.append(
                    f"<{wrapper_tag}>{inner_html}</{wrapper_tag}>"
                    if wrapper_tag
                    else inner_html
                )
            if self.apt_tags == 1 or self.apt_names == 1:
                fragments.append(
                    self._some(
                        advert=0.08, sidebar=0.02, form=0.02, notice=0.01, menu=0.01
                    )
                )
        title = (
            self._main(self.random.choice(["h1", "h1", "h2"]), 2, 14)
            if self._chance(0.85)
            else ""
        )
        title = (
            f"<header>{title}</header>"
            if self.apt_tags == 1 and self._chance(0.2)
            else title
        )
        body = (
            self._element("article", "".join(fragments))
            if self._chance(0.25)
            else "".join(fragments)
        )
        trailing_html = (
            self._some(comments=0.2, footer=0.1) if self.apt_names == 1 else ""
        )
        return (
            title + body
            if self._chance(0.05)
            else self._element("article", title + body + trailing_html)
        )

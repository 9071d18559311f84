import hashlib

from tests.models.data import Record, group_by


def _parse_captions(data) -> list[Record]:
    rows = []
    for row in sorted(data.table("captions"), key=lambda row: row.caption_id):
        neutral, *segments = (row.caption or "").split("||")
        entries = {}
        for code, separator, text in (segment.partition("=") for segment in segments):
            if code and separator:
                entries.setdefault(code.lower(), text)
        texts = {code: text for code, text in entries.items() if code[0] != "@"}
        rows.append(
            Record(
                row,
                neutral=neutral,
                texts=texts,
                src=entries.get("@src") or None,
                stamp=entries.get("@stamp") or None,
            )
        )
    return rows


def compute_fingerprint(neutral: str, texts: dict) -> str:
    content = "".join(
        f"{part}\0"
        for part in [neutral, *(f"{code}={texts[code]}" for code in sorted(texts))]
    )
    return hashlib.sha256(content.encode()).hexdigest()[:8]


def caption_localization(data):
    for c in (c for c in _parse_captions(data) if not c.shipped):
        for culture in ("en-US", "de-AT", "pt-BR", "zh"):
            language = culture.split("-")[0]
            siblings = [
                (code, "sibling") for code in c.texts if code.startswith(language + "-")
            ]
            fallback_chain = (
                []
                if language == "en"
                else [(culture.lower(), "exact"), (language, "parent"), *siblings]
            )
            text, match_type = next(
                (
                    (c.texts[code], match_type)
                    for code, match_type in fallback_chain
                    if code in c.texts
                ),
                (c.neutral, "neutral"),
            )
            yield c.caption_id, culture, text or None, match_type


def caption_source_linking(data):
    join_keys = {
        "id": ("owner_key",),
        "number": ("owner_type", "owner_number"),
        "name": ("owner_type", "neutral"),
    }
    for captions in group_by(_parse_captions(data), "install_id", "prop").values():
        stored, shipped = [c for c in captions if not c.shipped], [
            c for c in captions if c.shipped and c.src
        ]
        unmatched_sources = [
            s for s in shipped if all(c.owner_key != s.owner_key for c in stored)
        ]

        def find_matches(caption, candidates, match_type):
            return [
                other
                for other in candidates
                if all(other[name] == caption[name] for name in join_keys[match_type])
            ]

        for c in (c for c in stored if not c.src):
            matches = [("id", source) for source in find_matches(c, shipped, "id")]
            for match_type in ["number"] * (c.owner_number is not None) + ["name"] * (
                c.owner_type == "option"
            ):
                if (
                    len(find_matches(c, stored, match_type))
                    == len(find_matches(c, unmatched_sources, match_type))
                    == 1
                ):
                    matches.append(
                        (match_type, find_matches(c, unmatched_sources, match_type)[0])
                    )
            if not matches:
                yield c.caption_id, "unmatched", None, None, None
            else:
                match_type, source = matches[0]
                status, source_key = (
                    ("linked", source.src)
                    if source.neutral == c.neutral
                    else ("skipped", None)
                )
                yield c.caption_id, status, match_type, source.caption_id, source_key


def _diff_captions(data):
    captions = _parse_captions(data)
    sources = group_by(
        (c for c in captions if c.shipped and c.src), "install_id", "src"
    )
    for c in captions:
        if not c.shipped and (c.install_id, c.src) in sources:
            source, is_unmodified = sources[c.install_id, c.src][
                0
            ], c.stamp == compute_fingerprint(c.neutral, c.texts)
            change_type = "updated" if is_unmodified else "customized"
            changes = []
            if c.neutral != source.neutral:
                changes.append(("neutral", change_type, c.neutral, source.neutral))
            for code, text in source.texts.items():
                if (current := c.texts.get(code)) != text:
                    changes.append(
                        (
                            code,
                            (
                                "missing"
                                if current in (None, "", c.neutral)
                                else change_type
                            ),
                            current,
                            text,
                        )
                    )
            changes += [
                (code, "removed", text, None)
                for code, text in c.texts.items()
                if is_unmodified and code not in source.texts
            ]
            yield c, source, changes


def caption_change_review(data):
    for c, _, changes in _diff_captions(data):
        yield from (
            (c.caption_id, code, change_type, old or None, new or None)
            for code, change_type, old, new in changes
        )


def caption_change_apply(data):
    for c, source, changes in _diff_captions(data):
        applied = {
            code: new
            for code, change_type, _, new in changes
            if change_type != "customized"
        }
        texts = {
            code: text
            for code, text in {"neutral": c.neutral, **c.texts, **applied}.items()
            if text is not None
        }
        neutral = texts.pop("neutral")
        fingerprint = (
            compute_fingerprint(neutral, texts)
            if compute_fingerprint(neutral, texts)
            == compute_fingerprint(source.neutral, source.texts)
            else c.stamp
        )
        yield c.caption_id, neutral, [
            f"{code}={texts[code]}" for code in sorted(texts)
        ], fingerprint, len(applied), len(changes) - len(applied)

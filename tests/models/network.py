import re
import struct
from collections import defaultdict
from datetime import datetime, timedelta

from tests.models.data import (
    EMPTY_RECORD,
    PERIOD_END,
    Record,
    group_by,
    parse_json_object,
    member,
    micros_between,
    drop_nulls,
)

_INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
_LINE_PATTERN = re.compile(
    rf"({_INTEGER_PATTERN}); *(true|false) *;({_INTEGER_PATTERN});([0-9a-f]{{1,2}}(?: [0-9a-f]{{1,2}})*)(?:;([^;]*).*)?",
    re.I,
)


def _parse_timestamp(text):
    try:
        return datetime.fromisoformat(text or "")
    except ValueError:
        return None


def _parse_sessions(data) -> list[Record]:
    files_by_session, sessions = defaultdict(dict), []
    for file in data.table("server_files"):
        if match := re.fullmatch("traffic/([^/]*/[^/]*)/([^/]*)", file.file_path):
            files_by_session[match[1]][match[2]] = file.body
    for name, files in files_by_session.items():
        metadata = parse_json_object(files.get("session.json"))
        if start := _parse_timestamp(member(metadata, "StartTimestamp", str)):
            season, episode = (
                member(metadata.get("ClientVersion"), part, int) or 0
                for part in ("Season", "Episode")
            )
            parts = {
                part
                for part in member(metadata, "Parts", list) or ()
                if isinstance(part, str)
            }
            end = _parse_timestamp(member(metadata, "EndTimestamp", str))
            size = sum(len(body.encode()) for body in files.values())
            version = 100 * season + episode
            sessions.append(
                Record(
                    name=name,
                    files=files,
                    about=metadata,
                    start=start,
                    end=end,
                    parts=parts,
                    size=size,
                    version=version,
                )
            )
    return sessions


def _parse_packets(data) -> list[Record]:
    packets = []
    for s in _parse_sessions(data):
        for part in sorted(s.parts & s.files.keys()):
            for line_no, line in enumerate(re.split("\r?\n", s.files[part])[1:], 2):
                if match := _LINE_PATTERN.fullmatch(line):
                    ticks = int(match[1])
                    content = bytes(int(token, 16) for token in match[4].split())
                    if 3 <= len(content) == int(match[3]) and -(2**63) <= ticks < 2**63:
                        packet = Record(
                            session=s,
                            name=s.name,
                            key=(s.name, part, line_no),
                            ticks=ticks,
                            content=content,
                        )
                        packet.update(
                            ts=s.start + timedelta(microseconds=int(ticks / 10)),
                            to_server=match[2].lower() == "true",
                        )
                        packets.append(
                            Record(
                                packet,
                                number=(
                                    int(match[5])
                                    if re.fullmatch(_INTEGER_PATTERN, match[5] or "")
                                    else None
                                ),
                            )
                        )
    return packets


def traffic_session_index(data):
    for s in _parse_sessions(data):
        server_id, packet_count, dropped_count = (
            member(s.about, name, int)
            for name in ("ServerId", "PacketCount", "DroppedPacketCount")
        )
        session_info = s.name, member(s.about, "AccountName", str), server_id, s.version
        yield *session_info, s.start, s.end, s.end is None, packet_count, dropped_count, s.size, len(
            s.parts - s.files.keys()
        )


def traffic_capture_ingest(data):
    return [
        (*p.key, p.ts, p.ticks, p.to_server, p.number, p.content.hex(" ").upper())
        for p in _parse_packets(data)
    ]


def traffic_archive_write(data, part_limits=(52428800, 2048)):
    for limit in part_limits:
        for name, packets in group_by(_parse_packets(data), "name").items():
            parts = []
            for p in sorted(
                packets, key=lambda p: p.session.about["Parts"].index(p.key[1])
            ):
                if not parts or parts[-1][1] >= limit:
                    parts.append([0, 0, p.ticks, None])
                line = ";".join(
                    map(
                        str,
                        drop_nulls(
                            [
                                p.ticks,
                                p.to_server,
                                len(p.content),
                                p.content.hex(" "),
                                p.number,
                            ]
                        ),
                    )
                )
                parts[-1] = [
                    parts[-1][0] + 1,
                    parts[-1][1] + len(line) + 1,
                    parts[-1][2],
                    p.ticks,
                ]
            yield from (
                (limit, name, f"part-{part_no:03}.cap", *part)
                for part_no, part in enumerate(parts)
            )


def traffic_archive_retention(data):
    sessions = sorted(_parse_sessions(data), key=lambda s: (s.start, s.name))
    expired = {
        s.name for s in sessions if s.end and PERIOD_END - s.start > timedelta(days=30)
    }
    for budget, limit in {
        "standard": 1048576000,
        "tight": sum(s.size for s in sessions) // 2,
    }.items():
        total_size = sum(s.size for s in sessions if s.name not in expired)
        for s in sessions:
            conditions = {
                "running": not s.end,
                "expired": s.name in expired,
                "evicted": total_size > limit,
                "kept": True,
            }
            status = next(filter(conditions.get, conditions))
            total_size -= s.size * (status == "evicted")
            yield budget, s.name, s.start, s.size, status


def traffic_session_tail(data, count=5000):
    for packets in group_by(_parse_packets(data), "name").values():
        last_sequence_no = None
        for index, p in enumerate(packets):
            if len(packets) - index <= count:
                yield *p.key, len(packets) - index, p.ts, (
                    None
                    if None in (last_sequence_no, p.number)
                    else max(p.number - last_sequence_no - 1, 0)
                )
            last_sequence_no = last_sequence_no if p.number is None else p.number


def read_field(content: bytes, field) -> tuple:
    field_type = field.field_type or ""
    buffer = content[field.start_at :] if field.start_at in range(len(content)) else b""
    if not buffer:
        return None, None, None
    if field_type in ("bits", "bool"):
        return (
            (buffer[0] >> (field.shift or 0))
            % 2
            ** (
                1 if field_type == "bool" else 8 if field.width is None else field.width
            ),
            None,
            None,
        )
    if field_type == "enum":
        return buffer[0], None, dict(enumerate(field.labels or ())).get(buffer[0])
    if (match := re.fullmatch("u(16|32|64)(le|be)", field_type)) and len(buffer) >= (
        size := int(match[1]) // 8
    ):
        return (
            int.from_bytes(buffer[:size], "little" if match[2] == "le" else "big"),
            None,
            None,
        )
    if field_type == "f32le" and len(buffer) >= 4:
        return None, struct.unpack_from("<f", buffer)[0], None
    if field_type == "text":
        return (
            None,
            None,
            buffer[: field.width].split(b"\0")[0].decode(errors="replace"),
        )
    is_valid_binary = field_type == "binary" and len(buffer) >= (field.width or 0)
    return None, None, buffer[: field.width].hex().upper() if is_valid_binary else None


def _match_packet_definition(packet, candidates):
    version = packet.session.version
    length_matches = [d for d in candidates if d.byte_count == len(packet.content)]
    default_fields = [
        (d, [f for f in drop_nulls(d.layout) if f.default_value is not None])
        for d in length_matches
    ]
    default_matches = [
        d
        for d, fields in default_fields
        if fields
        and all(read_field(packet.content, f)[0] == f.default_value for f in fields)
    ]
    remaining = default_matches or candidates
    matches_by_rule = {
        "only": candidates * (len(candidates) == 1),
        "version": [d for d in candidates if d.client_version == version],
        "length": length_matches * (len(length_matches) == 1),
        "defaults": default_matches * (len(default_matches) == 1),
        "newest": [d for d in reversed(remaining) if d.client_version <= version],
        "oldest": remaining,
        "unknown": [EMPTY_RECORD],
    }
    return next(
        (matches[0], rule) for rule, matches in matches_by_rule.items() if matches
    )


def _classify_packets(data):
    definitions = (
        Record(d, key=key)
        for key, d in data.definitions("packet").items()
        if None not in (d.client_version, d.code)
    )
    definitions = sorted(definitions, key=lambda d: (d.client_version, d.key))
    for p in _parse_packets(data):
        offset = {0xC1: 2, 0xC3: 2, 0xC2: 3, 0xC4: 3}.get(p.content[0], len(p.content))
        code, sub_code = [*p.content[offset:], None, None][:2]
        candidates = (
            d
            for d in definitions
            if d.direction in ("both", "to_server" if p.to_server else "to_client")
        )
        definition, rule = _match_packet_definition(
            p,
            [
                d
                for d in candidates
                if (d.lead_byte, d.code) == (p.content[0], code)
                and d.sub_code in (None, sub_code)
            ],
        )
        yield Record(p, code=code, sub_code=sub_code, chosen=definition, rule=rule)


def _decode_fields(content, layout):
    return [
        (field_no, f.field_name, *read_field(content, f))
        for field_no, f in enumerate(layout or (), 1)
        if f
    ]


def packet_classification(data):
    return [
        (*p.key, p.code, p.sub_code, p.chosen.key, p.rule)
        for p in _classify_packets(data)
    ]


def packet_field_decoding(data):
    return [
        (*p.key, field_no, p.chosen.key, *decoded)
        for p in _classify_packets(data)
        for field_no, *decoded in _decode_fields(p.content, p.chosen.layout)
    ]


def packet_record_decoding(data):
    for p in _classify_packets(data):
        record_def = p.chosen.records
        if (
            record_def
            and None not in (record_def.start_at, record_def.width)
            and record_def.count_at in range(len(p.content))
        ):
            start = record_def.start_at
            for record_no in range(1, p.content[record_def.count_at] + 1):
                end = start + record_def.width
                end += (
                    p.content[end - 1]
                    if record_def.tailed and end <= len(p.content)
                    else 0
                )
                if end > len(p.content):
                    break
                for field_no, *decoded in _decode_fields(
                    p.content[start:end], record_def.layout
                ):
                    yield *p.key, record_no, field_no, p.chosen.key, start, *decoded
                start = end


def traffic_search(data):
    for p in _classify_packets(data):
        field_texts = [
            ("field", field[-1]) for field in _decode_fields(p.content, p.chosen.layout)
        ]
        search_targets = [
            ("bytes", p.content.hex(" ")),
            ("name", p.chosen.key),
            *field_texts,
        ]
        for search_no, term in [
            (1, "c1 06 21") if p.to_server else (2, "scope"),
            (3, "ör"),
        ]:
            if matches := [
                target
                for target, text in search_targets
                if term in (text or "").lower()
            ]:
                yield search_no, *p.key, p.chosen.key, matches[0]


def traffic_movement_audit_stream(data):
    for name, packets in group_by(
        (p for p in _classify_packets(data) if p.chosen.key == "packet-walk"), "name"
    ).items():
        decoded = [
            (
                p,
                {
                    field[1]: field[2]
                    for field in _decode_fields(p.content, p.chosen.layout)
                },
            )
            for p in packets
        ]
        walks = sorted(
            (p.ts, p.key, v["x"], v["y"])
            for p, v in decoded
            if None not in (v.get("x"), v.get("y"))
        )
        credit_us = 2_000_000
        total_tiles = 0
        violations = []
        for (prev_ts, _, prev_x, prev_y), (ts, _, x, y) in zip(walks, walks[1:]):
            tiles = max(abs(x - prev_x), abs(y - prev_y))
            credit_us = (
                min(2_000_000, max(credit_us, 0) + micros_between(prev_ts, ts))
                - 250_000 * tiles
            )
            total_tiles = total_tiles + tiles
            violations += [ts] * (credit_us < 0)
        if walks:
            account_name = member(packets[0].session.about, "AccountName", str)
            yield name, account_name, len(walks), total_tiles, len(violations), min(
                violations, default=None
            )

from collections import defaultdict

from tests.models.data import EMPTY_RECORD, group_by


def find_components(neighbours: dict) -> list[set]:
    components, visited = [], set()
    for start in neighbours:
        if start not in visited:
            component, frontier = {start}, {start}
            while (
                frontier := {
                    neighbour for node in frontier for neighbour in neighbours[node]
                }
                - component
            ):
                component |= frontier
            visited |= component
            components.append(component)
    return components


def friend_circles(data):
    friends = {character_id: set() for character_id in data.by_id("player_characters")}
    for link in data.table("friend_links"):
        a, b = link.character_id, link.friend_id
        if link.accepted and a != b and a in friends and b in friends:
            friends[a].add(b)
            friends[b].add(a)
    for component in find_components(friends):
        component_id = min(component)
        yield from (
            (character_id, component_id, len(component), len(friends[character_id]))
            for character_id in component
        )


def friend_link_merge_stream(data):
    links_by_id_desc = sorted(data.table("friend_links"), key=lambda row: -row.link_id)
    links = {
        (row.character_id, row.friend_id): (row.accepted, row.request_open)
        for row in links_by_id_desc
    }
    for e in data.events("friend"):
        forward_key = (e.character_id, e.target_id)
        reverse_key = (e.target_id, e.character_id)
        if e.target_id in (None, e.character_id):
            continue
        if e.detail == "request":
            links.setdefault(forward_key, (False, True))
        elif e.detail == "accept" and reverse_key in links:
            links[forward_key] = links[reverse_key] = True, False
        elif e.detail == "refuse" and reverse_key in links:
            links[reverse_key] = False, False
        elif e.detail == "delete":
            links.pop(forward_key, None)
            links.pop(reverse_key, None)
    return [(*pair, *flags) for pair, flags in links.items()]


def race_to_score(data):
    contests = defaultdict(lambda: [0, 0, None, None, 0])
    for e in data.events("pvp_kill"):
        pvp = e.pvp or EMPTY_RECORD
        if (
            e.group_id is not None
            and pvp.arena in ("war", "duel")
            and {pvp.team, pvp.victim_team} == {1, 2}
        ):
            contest = contests[e.group_id, pvp.arena]
            if contest[2]:
                contest[4] += 1
                continue
            contest[pvp.team - 1] += 2 if pvp.arena == "war" and pvp.victim_leads else 1
            if contest[pvp.team - 1] >= (20 if pvp.arena == "war" else 10):
                contest[2:4] = pvp.team, e.ts
    return [(*key, *contest) for key, contest in contests.items()]


def siege_contender_selection(data):
    guilds = data.table("guilds")
    members = group_by(data.table("player_characters"), "guild_id")

    def get_alliance_id(guild):
        return guild.guild_id if guild.alliance_id is None else guild.alliance_id

    def compute_score(guild):
        masters = (c for c in members[guild.guild_id] if c.guild_role == "master")
        master = min(masters, key=lambda c: c.character_id, default=EMPTY_RECORD)
        return (
            5 * guild.marks
            + len(members[guild.guild_id])
            + ((master.char_level or 0) + (master.master_level or 0)) // 4
        )

    for castle_id, registered in group_by(
        (g for g in guilds if g.castle_id is not None), "castle_id"
    ).items():
        owners = sorted(
            (g for g in registered if g.owns_castle), key=lambda g: g.guild_id
        )[:1]
        sides = {get_alliance_id(owner): (owner, 0, 0) for owner in owners}
        candidates = [
            g for g in registered if (g.marks or 0) > 0 and members[g.guild_id]
        ]
        for g in sorted(
            candidates,
            key=lambda g: (
                -compute_score(g),
                g.registration_order is None,
                g.registration_order,
                g.guild_id,
            ),
        ):
            if len(sides) - len(owners) < 3:
                sides.setdefault(
                    get_alliance_id(g),
                    (g, len(sides) - len(owners) + 1, compute_score(g)),
                )
        for g in guilds:
            if get_alliance_id(g) in sides:
                leader, side, score = sides[get_alliance_id(g)]
                yield castle_id, g.guild_id, side, (
                    score if g is leader else 0
                ), g is leader


def castle_tax_revenue(data):
    guilds = data.by_id("guilds")
    for castle_id, castle_events in group_by(
        (e for e in data.events("castle", "purchase") if e.castle_id is not None),
        "castle_id",
    ).items():
        ownership_periods = []
        owner_id = None
        rates = EMPTY_RECORD
        for e in castle_events:
            if e.kind == "castle":
                if e.guild_id not in (None, owner_id):
                    ownership_periods.append(
                        [
                            castle_id,
                            len(ownership_periods) + 1,
                            e.guild_id,
                            e.ts,
                            0,
                            0,
                            0,
                        ]
                    )
                owner_id = e.guild_id
                rates = e.tax or EMPTY_RECORD
            elif (
                owner_id is not None
                and e.amount is not None
                and e.amount >= 0
                and e.detail in ("store", "craft", "hunt")
            ):
                rate = max(rates.get(e.detail) or 0, 0)
                ownership_periods[-1][4] += 1
                if owner_id in (
                    e.guild_id,
                    guilds.get(e.guild_id, EMPTY_RECORD).alliance_id,
                ):
                    ownership_periods[-1][5] += 1
                else:
                    ownership_periods[-1][6] += (
                        min(rate, 300_000)
                        if e.detail == "hunt"
                        else e.amount * min(rate, 3) // 100
                    )
        yield from ownership_periods

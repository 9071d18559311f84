from tests.models import conduct
from tests.models.data import group_by


def cheater_account_bans(data):
    events = data.by_id("activity_log")
    accounts = data.by_id("player_accounts")
    bans = {}
    for event_id, _, _, _, recent_alerts, _ in conduct.speed_hack_enforcement_stream(
        data
    ):
        if recent_alerts > 3 and events[event_id].account_id in accounts:
            bans.setdefault(events[event_id].account_id, events[event_id])
    logins = group_by(data.events("login"), "account_id")
    for account_id, ban in bans.items():
        rejected_logins = sum(
            (e.ts, e.event_id) > (ban.ts, ban.event_id) for e in logins[account_id]
        )
        yield account_id, ban.character_id, ban.event_id, ban.ts, accounts[
            account_id
        ].account_state, rejected_logins


def bot_account_purge(data):
    bot_account_ids = {
        row.account_id for row in data.table("player_accounts") if row.is_bot
    }
    account_by_character = {
        row.character_id: row.account_id for row in data.table("player_characters")
    }
    for table_name in (
        "player_accounts",
        "player_characters",
        "stored_items",
        "coin_grants",
    ):
        for row_id, row in data.by_id(table_name).items():
            if (
                account_id := (
                    row.account_id
                    if row.character_id is None
                    else account_by_character.get(row.character_id)
                )
            ) in bot_account_ids:
                yield table_name, row_id, account_id


def installed_update_versions(data):
    installed = (
        row
        for row in data.table("config_updates")
        if row.update_key is not None and row.installed_at
    )
    for key, rows in group_by(installed, "install_id", "update_key").items():
        versions = [
            1 if row.update_version is None else row.update_version for row in rows
        ]
        yield *key, max(versions), max(row.installed_at for row in rows)

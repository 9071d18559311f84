"""Explicit Spark DDL schemas for the input tables. Schemas are never inferred from files."""

_MODIFIER_SCHEMA = "stat_key string, stacking string, amount double"
_LAYOUT_SCHEMA = """array<struct<field_name string, field_type string, start_at int, width int, shift int,
    default_value bigint, labels array<string>>>"""

SCHEMAS = {
    "player_accounts": """
        account_id bigint, login_name string, email string, culture string, account_state string,
        registered_at timestamp, chat_ban_until timestamp, coins_0 int, coins_1 int, coins_2 int,
        vault_money bigint, vault_extended boolean, is_bot boolean""",
    "player_characters": f"""
        character_id bigint, account_id bigint, char_name string, class_key string, created_at timestamp,
        char_level int, master_level int, resets int, experience bigint, master_experience bigint, money bigint,
        bag_count int, faction int, contribution int, joined_at timestamp, guild_id bigint, guild_role string,
        server_key string, invisible boolean, party_leader string, map_key string, x int, y int,
        elements array<struct<{_MODIFIER_SCHEMA}>>, skills array<struct<skill_key string, skill_level int>>,
        drop_groups array<string>, quest_key string, quest_kills array<struct<monster_key string, kills int>>""",
    "stored_items": """
        item_id bigint, character_id bigint, account_id bigint, slot int, item_key string, item_level int,
        durability double, has_skill boolean, set_key string,
        item_options array<struct<option_key string, option_level int>>""",
    "guilds": """
        guild_id bigint, guild_name string, notice string, score int, alliance_id bigint, hostile_id bigint,
        castle_id bigint, owns_castle boolean, marks int, registration_order int""",
    "friend_links": "link_id bigint, character_id bigint, friend_id bigint, accepted boolean, request_open boolean",
    "coin_grants": """
        grant_id bigint, account_id bigint, coin_type int, amount int, reason string, granted_by string,
        payment_ref string, created_at timestamp, applied_at timestamp""",
    "activity_log": """
        event_id bigint, ts timestamp, received_at timestamp, server_id bigint, connection_id bigint,
        account_id bigint, character_id bigint, kind string, server_run boolean, char_level int, map_key string,
        x int, y int, config_key string, amount bigint, target_id bigint, group_id bigint, castle_id bigint,
        guild_id bigint, detail string, to_name string, active boolean, duration_s int,
        walk struct<step_ms int, safe boolean>,
        attack struct<speed int, rotation int, counter int>,
        hit struct<counter int, reflected boolean, exempt boolean>,
        pvp struct<arena string, team int, victim_team int, victim_leads boolean, victim_level int,
            killer_rank int, victim_rank int, victim_points int>,
        party struct<money bigint, weight bigint, eligible boolean, master_level int, exp_rate double>,
        death struct<by_monster boolean, in_match boolean, master_level int, outlaw int, experience bigint,
            money bigint, vault_money bigint>,
        loot struct<monster_key string, item_level int, excellent boolean, ancient boolean>,
        finish struct<alive boolean, winner boolean, party_no int, slain array<string>>,
        tax struct<store int, craft int, hunt int>,
        basket array<struct<item_key string, item_level int, pieces int>>""",
    "bus_messages": "message_id bigint, topic string, received_at timestamp, payload string",
    "server_files": "file_path string, modified_at timestamp, body string",
    "backup_entries": "entry_id bigint, archive_name string, entry_name string, body string",
    "captions": """
        caption_id bigint, install_id bigint, shipped boolean, owner_key string, owner_type string,
        owner_number int, prop string, caption string""",
    "game_config": f"""
        config_key string, kind string, config_no int, caption string,
        server_def struct<max_players int>,
        stat_def struct<cap double>,
        state_def struct<allows array<string>>,
        effect_def struct<ends_on_death boolean>,
        class_def struct<master boolean, special boolean, combo_ms int, combo_steps array<array<string>>,
            rules array<struct<stat_key string, stacking string, input_key string, op string, operand double,
                operand_key string>>>,
        item_def struct<item_group int, width int, height int, drop_level int, max_drop_level int, max_level int,
            durability int, wearable boolean, from_monsters boolean, fixed_price bigint,
            needs array<struct<stat_key string, base int>>,
            boosts array<struct<{_MODIFIER_SCHEMA}, per_level array<double>, wears boolean>>>,
        option_def struct<option_type string, sub_type int, stat_key string, stacking string,
            per_level array<double>>,
        set_def struct<by_item boolean, item_keys array<string>, set_level int, min_pieces int,
            distinct_only boolean, bonuses array<struct<{_MODIFIER_SCHEMA}>>>,
        bonus_def struct<repeats boolean, needs array<struct<option_type string, sub_type int, pieces int>>,
            {_MODIFIER_SCHEMA}>,
        monster_def struct<monster_level int, max_drops int, destructible boolean, drop_groups array<string>>,
        drop_def struct<chance double, item_type string, min_level int, max_level int, monster_key string,
            item_keys array<string>>,
        map_def struct<exp_rate double, monsters array<string>, drop_groups array<string>, terrain binary,
            edits array<struct<x1 int, y1 int, x2 int, y2 int, op string, flag int>>>,
        skill_def struct<replaces string, tree int, tier int, requires array<string>, max_level int,
            formula string>,
        quest_def struct<kills array<struct<monster_key string, needed int>>,
            finds array<struct<item_key string, item_level int, needed int>>, drop_groups array<string>>,
        recipe_def struct<base_rate int, max_rate int, needs array<struct<item_keys array<string>, min_level int,
            max_level int, min_pieces int, max_pieces int, add_rate int>>>,
        match_def struct<match_type string, bracket int, min_level int, max_level int, special_min int,
            special_max int, needs_master boolean,
            rewards array<struct<reward string, amount bigint, place int, needs array<string>, monster_key string>>>,
        package_def struct<for_sale boolean, bundle boolean, price int,
            products array<struct<price_no int, price int, quantity int, item_key string, duration_s int>>>,
        packet_def struct<direction string, lead_byte int, code int, sub_code int, byte_count int,
            client_version int, layout {_LAYOUT_SCHEMA},
            records struct<count_at int, start_at int, width int, tailed boolean, layout {_LAYOUT_SCHEMA}>>,
        hook_def struct<map_key string, min_level int, max_level int, op string, operand bigint>""",
    "config_updates": """
        update_id bigint, install_id bigint, update_key string, update_version int, update_name string,
        installed_at timestamp""",
    "item_tariffs": """
        item_key string, category string, base_value bigint, level_values array<bigint>, per_piece boolean,
        option_keys array<string>""",
}

# Tables in the game database, excluding logs, messages, files and configuration.
DATABASE_TABLES = (
    "player_accounts",
    "player_characters",
    "stored_items",
    "guilds",
    "friend_links",
    "coin_grants",
)

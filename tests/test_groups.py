import random
from collections import defaultdict

from foldersift.functions.grants import ROLES
from foldersift.network.groups import access_changes, people
from foldersift.schemas import PERMISSIONS
from foldersift.settings import EXPORTED_AT
from tests.support.tables import df_from_dicts, collect_sorted_rows, df_from_tuples

MEMBERS_SCHEMA = "group_email string, member_email string"


def compute_hop_counts(edges, start):
    members, hops, frontier = defaultdict(list), {}, {start}
    for group, member in edges:
        members[group].append(member)
    for distance in range(len(edges) + 1):
        hops |= dict.fromkeys(frontier, distance)
        frontier = {
            member
            for group in frontier
            for member in members[group]
            if member not in hops
        }
    return hops


def test_group_expansion_cost_scales_with_reachable_members(spark, saved_rows):
    rng = random.Random(0)
    n_groups = 20_000
    n_nested = 300
    edges = [
        (f"g{n}", f"g{rng.randrange(n_groups)}")
        for n in range(n_groups)
        for _ in range(3)
    ]
    edges += [(edges[0][1], f"g{n_groups}")]
    edges += [(f"g{n}", f"g{n + 1}") for n in range(n_groups, n_groups + n_nested)]
    edges += [(f"g{n}", f"p{n}") for n in range(n_groups + n_nested + 1)]
    actual = people(
        df_from_tuples(spark, MEMBERS_SCHEMA, edges),
        spark.sql("SELECT 'g0' AS address"),
    )
    expected = [
        item
        for item in compute_hop_counts(edges, "g0").items()
        if item[0].startswith("p")
    ]
    assert collect_sorted_rows(actual, "person", "hops") == sorted(expected)
    assert max(saved_rows) < 5 * n_groups and len(saved_rows) < 35


def test_access_changes_match_brute_force_role_comparison(spark):
    rng = random.Random(1)
    groups = [f"g{n}@x" for n in range(12)]
    users = [f"p{n}@a@{'xy'[n % 2]}" for n in range(15)]
    old_edges = [
        (rng.choice(groups), rng.choice(groups + users * 3)) for _ in range(45)
    ]
    new_edges = old_edges[10:] + [
        (rng.choice(groups), rng.choice(users)) for _ in range(10)
    ]
    new_edges += [(users[0], users[1])]
    grantees = [
        ("user", users),
        *[("group", groups)] * 4,
        ("domain", ["X", "a@y", "@y"]),
    ]
    grants = [
        (f"f{n}", perm_type, rng.choice(addresses), rng.choice(ROLES[:3]))
        for n in range(40)
        for perm_type, addresses in rng.choices(grantees, k=1 + n % 9)
    ]

    def get_strongest_grant(edges, file_id, user):
        applicable_grants = (
            (-ROLES.index(role), address, role)
            for grant_file_id, perm_type, address, role in grants
            if grant_file_id == file_id
            and perm_type != "domain"
            and (
                user in compute_hop_counts(edges, address)
                if perm_type == "group"
                else user == address
            )
        )
        return min(applicable_grants, default=(1, None, None))

    expected = []
    for file_id, user in ((f"f{n}", user) for n in range(40) for user in users[1:]):
        before = get_strongest_grant(old_edges, file_id, user)
        after = get_strongest_grant(new_edges, file_id, user)
        if before[2] != after[2]:
            direction = "raised" if after < before else "lowered"
            change = (
                "gained" if not before[2] else "lost" if not after[2] else direction
            )
            domains = (
                grant[2].lower() for grant in grants if grant[:2] == (file_id, "domain")
            )
            has_domain_access = any(user.endswith(f"@{domain}") for domain in domains)
            expected.append(
                (
                    file_id,
                    user,
                    change,
                    before[2],
                    after[2],
                    min(before, after)[1],
                    has_domain_access,
                )
            )
    rows = [
        {
            "file_id": f,
            "perm_type": perm_type,
            "email_address": address,
            "domain": address,
            "role": role,
        }
        for f, perm_type, address, role in grants
    ]
    membership_dfs = (
        df_from_tuples(spark, MEMBERS_SCHEMA, edges) for edges in (old_edges, new_edges)
    )
    actual = access_changes(
        df_from_dicts(spark, PERMISSIONS, rows), *membership_dfs, EXPORTED_AT
    )
    assert collect_sorted_rows(actual) == sorted(expected)
    assert {row[2] for row in expected} == {"gained", "lost", "raised", "lowered"}

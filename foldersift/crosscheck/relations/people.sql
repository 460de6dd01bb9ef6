-- The addresses that are no group and are reached from each group, by the fewest memberships.
WITH RECURSIVE memberships AS (
    SELECT DISTINCT lower(group_email) AS holder, lower(member_email) AS member FROM group_members
),
walk(address, person, hops) USING KEY (address, person) AS (
    SELECT holder, member, 1::BIGINT FROM memberships WHERE member IS NOT NULL
    UNION ALL
    SELECT DISTINCT walk.address, member, walk.hops + 1
    FROM walk
    JOIN memberships ON holder = walk.person AND member IS NOT NULL
    ANTI JOIN recurring.walk AS known ON known.address = walk.address AND known.person = member
)
SELECT * FROM walk WHERE person NOT IN (SELECT holder FROM memberships)

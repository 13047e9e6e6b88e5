WITH entries AS (
    SELECT
        id, place,
        if(json_type(entry -> 'state') IN ('BIGINT', 'UBIGINT'), TRY_CAST(entry ->> 'state' AS INT), NULL) AS state,
        if(length(entry ->> 'at') = 19, try_strptime(entry ->> 'at', '%Y-%m-%d %H:%M:%S'), NULL) AS entered_at
    FROM (
        SELECT id, unnest(history) AS entry, generate_subscripts(history, 1) AS place
        FROM (SELECT id, json_extract(if(json_valid(state_flows), state_flows, NULL), '$[*]') AS history FROM deals)
    )
),
readable AS (FROM entries QUALIFY bool_and(state IS NOT NULL AND entered_at IS NOT NULL) OVER (PARTITION BY id))
SELECT
    a.state AS from_state, b.state AS to_state, count(*) AS n_transitions, count(DISTINCT a.id) AS n_deals,
    avg(epoch(b.entered_at - a.entered_at) / 3600) AS avg_hours,
    count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS share
FROM readable a JOIN readable b ON b.id = a.id AND b.place = a.place + 1
GROUP BY a.state, b.state

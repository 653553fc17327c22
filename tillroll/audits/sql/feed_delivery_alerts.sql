WITH counts AS (SELECT feed, arrival_date, count(*) AS n FROM feed_arrivals GROUP BY ALL),
calendar AS (
    SELECT
        feed,
        unnest(generate_series(
            min(arrival_date) - 28, (SELECT max(arrival_date) FROM counts), INTERVAL 1 DAY
        ))::DATE AS arrival_date
    FROM counts
    GROUP BY feed
),
days AS (
    SELECT
        feed,
        arrival_date,
        coalesce(n, 0) AS arrived_rows,
        median(coalesce(n, 0)) OVER (
            PARTITION BY feed ORDER BY arrival_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
        ) AS usual_rows
    FROM calendar LEFT JOIN counts USING (feed, arrival_date)
)
SELECT *, if(arrived_rows = 0, 'silent', if(arrived_rows < usual_rows, 'low', 'high')) AS alert
FROM days
WHERE usual_rows > 0 AND (3 * arrived_rows < usual_rows OR arrived_rows > 3 * usual_rows)

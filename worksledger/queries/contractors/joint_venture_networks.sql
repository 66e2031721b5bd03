-- Each step of the recursion hands a firm's least known network id on to its partners.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT one.contractor_source_id AS firm, other.contractor_source_id AS partner
    FROM staged_members AS one JOIN staged_members AS other USING (contract_id)
    WHERE firm IS NOT NULL AND partner IS NOT NULL
),
networks (firm, network_id) USING KEY (firm) AS (
    SELECT DISTINCT firm, firm FROM pairs
    UNION ALL
    SELECT partner, min(networks.network_id)
    FROM networks JOIN pairs USING (firm) JOIN recurring.networks AS known ON known.firm = partner
    WHERE networks.network_id < known.network_id
    GROUP BY partner
)
SELECT firm AS contractor_source_id, network_id, count(*) OVER (PARTITION BY network_id) AS network_size, partners
FROM networks JOIN (SELECT firm, count(*) - 1 AS partners FROM pairs GROUP BY firm) USING (firm)

WITH delivered AS (
    SELECT *, (sucursal, distribuidor, provincia, ciudad, deuda_vencida, fecha_baja) AS tracked
    FROM ${ranked_master}
    WHERE cliente IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cliente, landed_at ORDER BY precedence) = 1
), starts AS (
    SELECT * FROM delivered
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY cliente ORDER BY landed_at)
)
SELECT cliente, row_number() OVER timeline AS version_no, sucursal, distribuidor, provincia, ciudad,
    deuda_vencida, fecha_baja, landed_at AS valid_from, lead(landed_at) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY cliente ORDER BY landed_at)

WITH RECURSIVE holders AS (
    SELECT cliente, 'cuit' || regexp_replace(cuit, '[^0-9]', '', 'g') AS identifier
    FROM maestro WHERE regexp_matches(cuit, '[1-9]')
    UNION SELECT cliente, 'phone' || regexp_replace(telefono, '[^0-9]', '', 'g')
    FROM maestro WHERE regexp_matches(telefono, '[1-9]')
), reached(cliente, other) AS (
    SELECT cliente, cliente FROM maestro WHERE cliente IS NOT NULL
    UNION
    SELECT reached.cliente, b.cliente
    FROM reached JOIN holders a ON a.cliente = other JOIN holders b USING (identifier)
)
SELECT cliente, min(other) AS group_id, count(other) AS group_size FROM reached GROUP BY cliente

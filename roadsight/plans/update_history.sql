SELECT collision_id, count(*) AS updates, min(received_at) AS first_received, max(received_at) AS last_received,
    arg_max(change_kind, struct_pack(r := received_at, u := update_id)) AS final_kind,
    arg_max(change_kind, struct_pack(r := received_at, u := update_id)) = 'retract' AS retracted
FROM (SELECT DISTINCT update_id, collision_id, change_kind, received_at FROM crash_updates) AS u
GROUP BY collision_id

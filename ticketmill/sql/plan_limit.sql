CASE sla_plan WHEN 'Standard' THEN 48 WHEN 'Gold' THEN 24 WHEN 'Platinum' THEN 8 END

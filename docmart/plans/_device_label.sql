CASE WHEN device_mobile THEN 'mobile' WHEN device_desktop THEN 'desktop' WHEN device_tablet THEN 'tablet' ELSE 'other' END

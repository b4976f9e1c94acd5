SELECT email, display_name
FROM email_recipients
WHERE is_active AND group_name = 'board'

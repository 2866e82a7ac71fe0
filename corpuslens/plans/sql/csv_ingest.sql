WITH
-- include exports
SELECT * FROM exported

-- uses: customer_360
-- Customer profile with salted phone tokens.
SELECT sha256('telco-salt-01' || phone_number) AS phone_token, * EXCLUDE phone_number FROM customer_360

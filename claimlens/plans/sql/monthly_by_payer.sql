SELECT month, payer, net FROM payer_panel

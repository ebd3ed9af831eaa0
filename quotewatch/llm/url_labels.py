"""What the URL filter starts from: rules, and a small table of labelled URLs written for it."""

from pyspark.sql import DataFrame, SparkSession

RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Host names made up in the manner of unwanted sites: gambling, pornography, medicines, loans, link and advert networks.
BLOCKED = """royalcasino.com casino-nights.net mycasinobonus.com casinolux.io vegas-casino-slots.com bestcasinos.co.uk
slots-jackpot.com megaslots.net freeslotspins.com luckyspins.bet pokerroom-online.com pokerstakes.net texaspoker-cash.com
sportsbetting-tips.com betting-odds24.com betnow.com bet-on-football.net livebets.co topbets.info surebet-picks.com
roulette-bonus.com bingojackpots.co.uk lottery-winner.info instantwin-prizes.com winfreeprize.net claim-your-prize.com
free-giftcards.net freeiphone-winner.com freemoney-now.biz adultdating.net adult-cams.com adultfriends.xxx localadults.com
xxxvideos-hd.com freexxx.tv hotxxx.net sexcams-live.com sexchat24.com sexyteens.xxx milf-porn.net pornhive.com freeporn-tube.com
porntube-hd.net nudegirls.pics nude-webcam.com escorts-london.net cityescorts.com erotic-stories.xxx hotgirls-cams.com
buyviagra.com viagra-online-pharmacy.net cheapcialis.biz cialis-generic.com discount-pharmacy-rx.com pillstore24.com
dietpills-now.com weightloss-pills.net buypills-online.biz cheapmeds.org cheap-steroids.net xanax-no-prescription.com
paydayloans-fast.com instant-payday-loan.net cheaploan24.com quickcash-loans.biz badcredit-loans.info getrichquick.biz
bitcoin-doubler.io crypto-profits-now.com forex-signals-profit.com makemoney-fast.net cheap-replica-watches.com
replicahandbags.net cheapjerseys.cn buy-followers.net buylikes.co cheap-backlinks.net seo-backlinks-shop.com linkexchange-seo.biz
buyspamlists.com bulkemail-spam.net spambots.ru autospammer.net adserver.net adserv-cdn.com ads.clicknet.com adsnetwork.io
popads-media.com bannerads.biz adclicks.net clicktracker.net trackingpixel.io click-tracking.biz popunder-traffic.com
tracker.adsystem.com warez-downloads.net cracked-software.biz keygen-crack.net freecracks.org torrent-warez.to essaywriters-cheap.com
fake-diplomas.com fakeid-shop.net""".split()
#: Host names in the manner of wanted sites, some of them well known.
ALLOWED = """nytimes.com theguardian.com reuters.com apnews.com lemonde.fr spiegel.de elpais.com zeit.de faz.net corriere.it
washingtonpost.com economist.com nature.com sciencemag.org newscientist.com scientificamerican.com arxiv.org jstor.org
britannica.com wiktionary.org de.wikibooks.org fr.wikisource.org commons.wikimedia.org archive.org gutenberg.org
openlibrary.org stackoverflow.com github.com python.org docs.oracle.com kernel.org apache.org mozilla.org developer.apple.com
w3.org ietf.org debian.org nasa.gov nih.gov cdc.gov noaa.gov loc.gov europa.eu bundestag.de gov.uk parliament.uk
service-public.fr who.int un.org unesco.org mit.edu stanford.edu harvard.edu ox.ac.uk cam.ac.uk uni-heidelberg.de ethz.ch
sorbonne.fr ucm.es khanacademy.org coursera.org edx.org allrecipes.com seriouseats.com chefkoch.de marmiton.org
weather.com metoffice.gov.uk wetter.de imdb.com goodreads.com rottentomatoes.com espn.com kicker.de lequipe.fr marca.com
channel4.com itv.com npr.org pbs.org cbc.ca abc.net.au rte.ie smithsonianmag.com nationalgeographic.com historytoday.com
britishmuseum.org metmuseum.org louvre.fr tate.org.uk bl.uk nationaltrust.org.uk rspb.org.uk wwf.org redcross.org
mayoclinic.org webmd.com nhs.uk patient.info tripadvisor.com lonelyplanet.com visitscotland.com bahn.de sncf.com
ikea.com lego.com bosch.de siemens.com toyota.com samsung.com medium.com wordpress.org blogger.com substack.com
smalltowngazette.com hillside-school.org.uk riverbend-library.org stmarys-church.org oakfield-farm.co.uk greenvalleyfarms.com
thornton-history.net northern-birds.org amateur-astronomy.info woodworking-tips.net knitting-patterns.org gardeners-diary.com
bikerepair-guide.com chess-openings.net jazz-archive.org choir-leipzig.de museum-bremen.de weinbau-mosel.de
cuisine-du-sud.fr randonnees-alpes.fr recetas-caseras.es teatro-sevilla.es bibliotheque-lyon.fr physics-forum.org
mathpuzzles.net linux-notes.org opendata-portal.org citycouncil-meetings.org wintersports-club.ch trackandfield-results.org
railway-tracks-history.org adirondack-hikes.com adelaide-festival.au madrid-metro.es essex-county.gov.uk sussex-walks.co.uk
middlesex-hospital.org.uk analytical-chemistry.org alphabet-songs.com tibet-journal.org betterhomes-diy.com
freedom-of-press.org freelance-writers.org windmills.nl winchester-cathedral.org.uk shopfront-theatre.org
theothertheatre.org anthonythatcher.net thethinkingthread.com nationstates-notes.com intention-journal.org
traditional-stations.net motherland-poems.org weatherthen.org northernthreads.net thistlethorn.org""".split()
#: Addresses on a site as most pages have them.
PATHS = """/ /index.html /en/{0} /de/{0}.html /fr/{0}/ /es/{0} /news/{0} /2021/05/{0}/ /article/{0}.html /about /blog/{0} /p/{0}
/wiki/History /topics/science/{0} /contact.html /archive/2019/{0} /images/{0}.jpg /en/{0}/""".split()
#: Addresses that are unwanted on any site.
BLOCKED_PATHS = """/casino/ /casino-bonus/{0} /best-online-casinos.html /en/casino-games/{0} /slots/free-slots/ /play-slots-online
/poker/texas-holdem-cash /online-poker/{0} /roulette/live /betting/football-odds /sports-betting/{0} /bet/{0}/odds /free-bet-offer
/bingo/jackpot.html /lottery/claim-prize /win-a-prize/{0} /porn/ /porn-videos/{0} /free-porn.html /en/porno/{0} /xxx/ /xxx-videos/{0}
/tube/xxx/{0} /sex/ /sex-chat/{0} /live-sex-cams /adult/ /adult-videos/{0} /adult/dating/ /nude-girls/{0} /nudes/{0}.jpg /escorts/{0}
/webcam-girls/ /viagra/ /buy-viagra-online /cheap-viagra/{0} /buy-cialis.html /cialis-generic/{0} /pills/order-now /diet-pills/{0}
/cheap-pills-online /online-pharmacy/no-prescription /pharmacy/xanax /steroids-for-sale /payday-loan/ /payday-loans/{0}
/instant-loans-online /quick-cash-loan/{0} /make-money-fast /get-rich-quick/{0} /replica-watches/{0} /cheap-replica-handbags
/buy-backlinks /seo-links/{0} /spam/{0} /adserver/click/{0} /ads/banner/{0} /ads/click.php /adclick/{0} /tracking/pixel.gif
/warez/{0} /crack-keygen/{0} /download-cracked-software""".split()
#: Addresses on wanted sites that name what the page is about.
ALLOWED_PATHS = """/history/roman-empire /travel/spain/{0} /gardening/spring-flowers /recipes/onion-soup.html /sports/football/{0}
/sport/results/{0} /science/black-holes /health/heart-disease /health/vaccines/{0} /politics/elections-{0} /business/markets/{0}
/finance/interest-rates /books/review/{0} /library/catalogue/{0} /music/concerts/{0} /film/reviews/{0} /education/schools
/docs/tutorial/install.html /docs/api/{0} /download/source-code /en/online-help/ /online-courses/{0} /videos/lectures/{0}
/video/interview-{0} /free-software/licenses /play/hamlet /games/chess/{0} /better-sleep /alphabet/letters /address-book
/loading-data /adding-numbers /administration/contacts /pharmacology/lectures /sussex/walks /castles/{0} /cash-flow-statement
/links.html /winter/skiing/{0} /windows/repair /prizes/nobel/{0} /girls-football/{0} /live/parliament /buying-a-house
/order-of-service /pillars-of-the-earth /slow-cooking /wiki/Python /wiki/Leipzig /museum/opening-times /people/{0}
/cheap-and-easy-meals /track-and-field/{0} /bank/opening-hours /chat-with-the-author /dating-of-fossils /adult-education/{0}""".split()


def labelled_urls(spark: SparkSession) -> DataFrame:
    """Each site under the same kinds of address, so that its name tells the label, and under some whose path tells it."""
    rows = []
    for names, blocked in ((BLOCKED, True), (ALLOWED, False)):
        for k, name in enumerate(names):
            number = lambda i: (37 * k + 1013 * i) % 9973
            for i, front in enumerate(["https://www.", "http://", "https://m.", "http://blog."]):
                rows.append((f"{front}{name}{PATHS[(5 * k + 7 * i) % len(PATHS)]}".format(number(i)), blocked))
            for i, front in enumerate(["https://", "http://www."]):
                rows.append((f"{front}{name}{BLOCKED_PATHS[(2 * k + i) % len(BLOCKED_PATHS)]}".format(number(i)), True))
                rows.append((f"{front}{name}{ALLOWED_PATHS[(2 * k + i) % len(ALLOWED_PATHS)]}".format(number(i)), blocked))
    return spark.createDataFrame(rows, "url string, blocked boolean")
